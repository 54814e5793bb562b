WITH days AS (
    SELECT product_parent, review_date, count(*) AS n_reviews,
           count(*) FILTER (star_rating = 5) AS n_five_star,
           count(*) FILTER (verified_purchase IN ('Y', 'y')) AS n_verified
    FROM reviews
    WHERE product_parent IS NOT NULL AND review_date IS NOT NULL
    GROUP BY product_parent, review_date
    HAVING count(*) >= 5
), compared AS (
    SELECT product_parent, review_date, n_reviews,
           (SELECT count(*) FROM reviews
            WHERE product_parent = days.product_parent
              AND review_date BETWEEN days.review_date - 30 AND days.review_date - 1) AS n_before,
           n_five_star, n_verified
    FROM days
)
SELECT * FROM compared WHERE 6 * n_reviews >= n_before
