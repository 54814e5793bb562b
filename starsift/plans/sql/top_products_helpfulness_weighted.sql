-- uses: complete_reviews
WITH weighted AS (
    SELECT *, 1 + greatest(coalesce(helpful_votes, 0), 0)::BIGINT AS weight FROM complete_reviews
), products AS (
    SELECT product_category, product_parent, product_title,
           sum(weight * star_rating) / sum(weight) AS weighted_avg,
           sum(weight)::BIGINT AS total_weight, count(*) AS n_ratings,
           (SELECT sum(weight * star_rating) / sum(weight) FROM weighted) AS prior
    FROM weighted
    GROUP BY product_category, product_parent, product_title
)
SELECT product_category, product_parent, product_title,
       (weighted_avg * total_weight + 200 * prior) / (total_weight + 200) AS bayes_rating,
       weighted_avg, total_weight, n_ratings
FROM products
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent, product_title) = 1
