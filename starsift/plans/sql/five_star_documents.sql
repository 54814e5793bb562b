-- uses: review_lines_extract
SELECT file_name, review_id, review_body FROM review_lines_extract WHERE star_rating = 5
