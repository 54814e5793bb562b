-- uses: complete_file_reviews
WITH files AS (SELECT file_name, count(*) AS n_rows FROM review_files_load GROUP BY file_name)
SELECT file_name, n_rows, count(star_rating) AS n_complete, avg(star_rating) AS avg_rating,
       max(review_date) AS last_date
FROM files LEFT JOIN complete_file_reviews USING (file_name)
GROUP BY file_name, n_rows
