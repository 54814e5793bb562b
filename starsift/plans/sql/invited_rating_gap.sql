WITH kinds AS (
    SELECT product_category, product_parent, vine IN ('Y', 'y') AS is_invited,
           count(*) AS n, avg(star_rating) AS mean
    FROM reviews
    WHERE star_rating IS NOT NULL AND vine IN ('Y', 'y', 'N', 'n')
    GROUP BY ALL
)
SELECT product_category, count(*) AS n_products, sum(invited.n)::BIGINT AS n_invited,
       sum(ordinary.n)::BIGINT AS n_ordinary, avg(invited.mean) AS invited_avg,
       avg(ordinary.mean) AS ordinary_avg
FROM kinds AS invited JOIN kinds AS ordinary USING (product_category, product_parent)
WHERE invited.is_invited AND NOT ordinary.is_invited
GROUP BY product_category
