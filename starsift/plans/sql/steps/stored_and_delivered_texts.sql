-- defines: texts
-- uses: deliveries
SELECT row_number() OVER () AS doc, *
FROM (
    SELECT 'stored' AS corpus, product_category, review_body FROM reviews
    UNION ALL
    SELECT 'delivered', product_category, review_body FROM deliveries
)
