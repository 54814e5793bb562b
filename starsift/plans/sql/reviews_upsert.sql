WITH latest AS (
    SELECT * EXCLUDE (delivery_id, delivered_at), delivery_id
    FROM review_deliveries
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY delivered_at DESC, delivery_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * EXCLUDE (source_file), NULL FROM reviews ANTI JOIN latest USING (review_id)
