-- uses: deliveries
WITH pauses AS (
    SELECT *, delivered_at > lag(delivered_at) OVER in_order + INTERVAL 30 MINUTE AS starts
    FROM deliveries
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY delivered_at, delivery_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY delivered_at)
                  AS sitting
    FROM pauses
)
SELECT customer_id, min(delivered_at) AS first_at, max(delivered_at) AS last_at,
       count(*) AS n_deliveries, count(*) FILTER (star_rating = 5) AS n_five_star
FROM numbered
GROUP BY customer_id, sitting
