-- uses: complete_reviews
WITH rated AS (SELECT *, date_trunc('month', review_date)::DATE AS month FROM complete_reviews),
months AS (
    SELECT *, (SELECT avg(star_rating) FROM rated WHERE month <= month_start) AS prior
    FROM (SELECT DISTINCT product_category, month AS month_start FROM rated)
), leaders AS (
    SELECT product_category, month_start, product_parent, product_title,
           (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating,
           count(*) AS n_ratings
    FROM months JOIN rated USING (product_category)
    WHERE month <= month_start
    GROUP BY product_category, month_start, product_parent, product_title, prior
    QUALIFY row_number() OVER (PARTITION BY product_category, month_start
                               ORDER BY bayes_rating DESC, product_parent, product_title) = 1
)
SELECT *, [product_parent, product_title] IS DISTINCT FROM lag([product_parent, product_title])
              OVER (PARTITION BY product_category ORDER BY month_start) AS changed
FROM leaders
