-- uses: deliveries
WITH numbered AS (
    SELECT *, count(*) FILTER (star_rating > 2) OVER (
                  PARTITION BY product_parent ORDER BY delivered_at, delivery_id) AS run
    FROM deliveries
    WHERE product_parent IS NOT NULL AND star_rating IS NOT NULL
)
SELECT product_parent, first(delivery_id ORDER BY delivered_at, delivery_id) AS first_delivery_id,
       min(delivered_at) AS first_at, max(delivered_at) AS last_at, count(*) AS n_low
FROM numbered
WHERE star_rating <= 2
GROUP BY product_parent, run
HAVING count(*) >= 3
