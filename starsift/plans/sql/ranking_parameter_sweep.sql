-- uses: product_scores
WITH weights AS (SELECT *, unnest([10, 50, 200, 1000]) AS prior_weight FROM product_scores),
contests AS (
    SELECT prior_weight, unnest([false, true]) AS floor_applied,
           product_category, product_parent, product_title,
           (avg_rating * n_ratings + prior_weight * (SELECT prior FROM overall_prior))
               / (n_ratings + prior_weight) AS bayes_rating,
           avg_rating, n_ratings
    FROM weights
)
SELECT *, count(*) OVER contest AS n_competing
FROM contests
WHERE NOT floor_applied OR avg_rating >= 4.5
WINDOW contest AS (PARTITION BY prior_weight, floor_applied, product_category)
QUALIFY row_number() OVER (contest ORDER BY bayes_rating DESC, product_parent, product_title) = 1
