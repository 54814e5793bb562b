WITH reviewed AS (SELECT DISTINCT customer_id, product_parent FROM reviews)
SELECT a.product_parent,
       row_number() OVER (PARTITION BY a.product_parent
                          ORDER BY count(*) DESC, b.product_parent)::INTEGER AS position,
       b.product_parent AS other_parent, count(*) AS n_shared
FROM reviewed AS a JOIN reviewed AS b USING (customer_id)
WHERE a.product_parent <> b.product_parent
GROUP BY a.product_parent, b.product_parent
HAVING count(*) >= 2
QUALIFY position <= 5
