WITH cells AS (
    UNPIVOT (SELECT product_id, product_parent, product_title, product_category FROM reviews)
    ON product_parent, product_title, product_category INTO NAME field VALUE content
),
commonest AS (
    SELECT product_id, field, content FROM cells GROUP BY product_id, field, content
    QUALIFY row_number() OVER (PARTITION BY product_id, field ORDER BY count(*) DESC, content) = 1
),
usual AS (
    SELECT product_id,
           min(content) FILTER (field = 'product_parent') AS parent,
           min(content) FILTER (field = 'product_title') AS title,
           min(content) FILTER (field = 'product_category') AS category
    FROM commonest GROUP BY product_id
),
filled AS (
    SELECT *, [coalesce(product_parent, parent), coalesce(product_title, title),
               coalesce(product_category, category)] AS product,
           list_count([product_parent, product_title, product_category]) AS n_given
    FROM reviews LEFT JOIN usual USING (product_id)
)
SELECT source_file, review_id, product_id,
       product[1] AS product_parent, product[2] AS product_title, product[3] AS product_category,
       (list_count(product) - n_given)::INT AS n_filled,
       list_count(product) = 3 AND customer_id IS NOT NULL AND review_id IS NOT NULL
           AND product_id IS NOT NULL AND star_rating IS NOT NULL
           AND review_date IS NOT NULL AS complete
FROM filled
