-- uses: deliveries
WITH judged AS (SELECT *, delivered_at::DATE - review_date > 7 AS is_late FROM deliveries)
SELECT product_category, review_date, count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (is_late) AS n_late, avg(star_rating) FILTER (NOT is_late) AS avg_rating
FROM judged
WHERE product_category IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL
GROUP BY product_category, review_date
