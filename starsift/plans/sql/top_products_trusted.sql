-- uses: complete_reviews
WITH kept AS (
    SELECT * FROM complete_reviews
    WHERE verified_purchase IN ('Y', 'y')
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, product_category, product_parent, product_title
        ORDER BY review_date DESC, star_rating) = 1
), scores AS (
    SELECT product_category, product_parent, product_title,
           (avg(star_rating) * count(*) + 200 * (SELECT avg(star_rating) FROM kept))
               / (count(*) + 200) AS bayes_rating,
           avg(star_rating) AS avg_rating, count(*) AS n_ratings
    FROM kept
    GROUP BY product_category, product_parent, product_title
)
SELECT * FROM scores
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent, product_title) = 1
