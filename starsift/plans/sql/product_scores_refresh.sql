-- uses: reviews_upsert, product_scores
WITH complete AS (
    SELECT * FROM reviews_upsert
    WHERE customer_id IS NOT NULL AND review_id IS NOT NULL AND product_id IS NOT NULL
      AND product_parent IS NOT NULL AND product_title IS NOT NULL AND product_category IS NOT NULL
      AND star_rating IS NOT NULL AND review_date IS NOT NULL
), scores AS (
    SELECT product_category, product_parent, product_title,
           (avg(star_rating) * count(*) + 200 * (SELECT avg(star_rating) FROM complete))
               / (count(*) + 200) AS bayes_rating,
           avg(star_rating) AS avg_rating, count(*) AS n_ratings
    FROM complete
    GROUP BY product_category, product_parent, product_title
)
SELECT scores.*, coalesce(product_scores.n_ratings, 0) AS n_ratings_before
FROM scores LEFT JOIN product_scores USING (product_category, product_parent, product_title)
