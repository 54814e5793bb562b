-- uses: complete_reviews
SELECT 'all' AS scope, 'ALL' AS group_name, count(*) AS n_ratings, avg(star_rating) AS prior
FROM complete_reviews
HAVING count(*) > 0
UNION ALL
SELECT 'category', product_category, count(*), avg(star_rating)
FROM complete_reviews
GROUP BY product_category
UNION ALL
SELECT 'file', source_file, count(*), avg(star_rating)
FROM reviews
WHERE product_parent IS NOT NULL AND product_title IS NOT NULL AND star_rating IS NOT NULL
GROUP BY source_file
