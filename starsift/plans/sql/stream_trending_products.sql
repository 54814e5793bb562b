-- uses: deliveries
WITH windows AS (
    SELECT *, delivered_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM deliveries
    WHERE product_category IS NOT NULL AND product_parent IS NOT NULL
)
SELECT window_start, product_category,
       row_number() OVER (PARTITION BY window_start, product_category
                          ORDER BY count(*) DESC, product_parent)::INTEGER AS position,
       product_parent, count(*) AS n_deliveries, avg(star_rating) AS avg_rating
FROM windows
GROUP BY window_start, product_category, product_parent
QUALIFY position <= 3
