-- uses: review_lines_extract, file_labels
SELECT file_name, star_rating, count(*) AS corpus_size, corpus_label
FROM review_lines_extract JOIN file_labels USING (file_name)
GROUP BY file_name, star_rating, corpus_label
