-- defines: texts
-- uses: review_lines_extract
SELECT row_number() OVER () AS doc, '' AS corpus, * FROM review_lines_extract
