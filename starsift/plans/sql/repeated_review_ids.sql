WITH versions AS (
    SELECT review_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM reviews)
    GROUP BY review_id
)
SELECT review_id, count(*) AS n_rows, n_versions, count(DISTINCT source_file) AS n_files,
       min(star_rating) AS min_rating, max(star_rating) AS max_rating
FROM reviews JOIN versions USING (review_id)
GROUP BY review_id, n_versions
HAVING count(*) > 1
