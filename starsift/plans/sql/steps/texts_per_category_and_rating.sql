-- defines: texts
SELECT row_number() OVER () AS doc,
       {'product_category': product_category, 'rating': rating} AS corpus, review_body
FROM (
    SELECT -1 AS rating, * FROM reviews
    UNION ALL
    SELECT star_rating, * FROM reviews WHERE star_rating BETWEEN 1 AND 5
)
WHERE product_category IS NOT NULL
