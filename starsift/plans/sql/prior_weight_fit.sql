-- uses: complete_reviews
WITH rated AS (
    SELECT *, avg(star_rating) OVER product AS product_mean, count(*) OVER product AS product_size,
           avg(star_rating) OVER (PARTITION BY product_category) AS prior
    FROM complete_reviews
    WINDOW product AS (PARTITION BY product_category, product_parent, product_title)
), moments AS (
    SELECT product_category, count(DISTINCT (product_parent, product_title)) AS n_products,
           count(*) AS n_ratings, prior,
           sum((star_rating - product_mean) ^ 2) / nullif(n_ratings - n_products, 0)
               AS within_variance,
           sum((product_mean - prior) ^ 2) / nullif(n_products - 1, 0) AS between_variance,
           (n_ratings - sum(product_size) / n_ratings) / nullif(n_products - 1, 0) AS typical_size
    FROM rated
    GROUP BY product_category, prior
)
SELECT product_category, n_products, n_ratings, prior, within_variance,
       CASE WHEN between_variance - within_variance >= 0.000001
            THEN typical_size * within_variance / (between_variance - within_variance)
       END AS prior_weight
FROM moments
