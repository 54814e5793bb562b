WITH main AS (
    SELECT customer_id, product_category AS main_category
    FROM reviews
    WHERE product_category IS NOT NULL
    GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1
)
SELECT customer_id, count(*) AS n_reviews, count(DISTINCT product_parent) AS n_products,
       count(*) FILTER (verified_purchase IN ('Y', 'y')) AS n_verified,
       avg(star_rating) AS avg_rating, min(review_date) AS first_date,
       max(review_date) AS last_date, main_category
FROM reviews LEFT JOIN main USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id, main_category
