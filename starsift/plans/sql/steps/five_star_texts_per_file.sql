-- defines: texts
-- uses: review_lines_extract
SELECT row_number() OVER () AS doc, file_name AS corpus, *
FROM review_lines_extract
WHERE star_rating = 5
