-- uses: top_products
WITH rated AS (
    SELECT *, avg(star_rating) OVER (PARTITION BY source_file) AS prior
    FROM reviews
    WHERE contains(source_file, 'shop') AND product_parent IS NOT NULL
      AND product_title IS NOT NULL AND star_rating IS NOT NULL
), winners AS (
    SELECT 'global_prior' AS variant, * RENAME (product_category AS ranked_in) FROM top_products
    UNION ALL
    SELECT 'min_average', * FROM product_scores
    WHERE avg_rating >= 4.5
    QUALIFY row_number() OVER (
        PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent, product_title) = 1
    UNION ALL
    SELECT 'per_file', source_file, product_parent, product_title,
           (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating,
           avg(star_rating), count(*)
    FROM rated
    GROUP BY source_file, product_parent, product_title, prior
    HAVING avg(star_rating) >= 4.5
    QUALIFY bayes_rating = max(bayes_rating) OVER (PARTITION BY source_file)
)
SELECT *, count(DISTINCT variant) OVER (
              PARTITION BY product_parent, product_title)::INTEGER AS n_variants
FROM winners
