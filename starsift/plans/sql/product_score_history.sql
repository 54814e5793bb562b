-- uses: overall_prior
WITH rated AS (SELECT *, date_trunc('month', review_date)::DATE AS month FROM complete_reviews),
months AS (
    SELECT DISTINCT product_category, product_parent, product_title, month AS month_start FROM rated
)
SELECT product_category, product_parent, product_title, month_start,
       count(*) FILTER (month = month_start) AS n_month, count(*) AS n_ratings,
       (sum(star_rating) + 200 * (SELECT prior FROM overall_prior)) / (count(*) + 200)
           AS bayes_rating,
       avg(star_rating) FILTER (month > month_start - INTERVAL 12 MONTH) AS recent_avg
FROM months JOIN rated USING (product_category, product_parent, product_title)
WHERE month <= month_start
GROUP BY product_category, product_parent, product_title, month_start
