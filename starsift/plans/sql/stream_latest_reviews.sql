-- uses: deliveries
SELECT review_id, delivery_id, delivered_at, product_parent, star_rating,
       first_value(star_rating) OVER (review ORDER BY delivered_at, delivery_id) AS first_rating,
       count(*) OVER review AS n_versions
FROM deliveries
WHERE review_id IS NOT NULL
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (review ORDER BY delivered_at DESC, delivery_id DESC) = 1
