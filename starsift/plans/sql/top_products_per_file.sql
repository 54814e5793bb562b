-- uses: review_files_load, file_labels
WITH rated AS (
    SELECT *, avg(star_rating) OVER (PARTITION BY file_name) AS prior
    FROM review_files_load
    WHERE contains(file_name, 'shop') AND product_parent IS NOT NULL
      AND product_title IS NOT NULL AND star_rating IS NOT NULL
)
SELECT file_name, category_label AS product_category, product_parent, product_title,
       (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating,
       avg(star_rating) AS avg_rating, count(*) AS n_ratings
FROM rated JOIN file_labels USING (file_name)
GROUP BY file_name, category_label, product_parent, product_title, prior
HAVING avg_rating >= 4.5
QUALIFY bayes_rating = max(bayes_rating) OVER (PARTITION BY file_name)
