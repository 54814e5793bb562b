WITH flags AS (
    SELECT source_file,
           MAP {'customer_id': customer_id IS NULL, 'review_id': review_id IS NULL,
                'product_id': product_id IS NULL, 'product_parent': product_parent IS NULL,
                'product_title': product_title IS NULL,
                'product_category': product_category IS NULL,
                'star_rating': star_rating IS NULL, 'review_date': review_date IS NULL} AS missing
    FROM reviews
), cells AS (
    SELECT source_file, unnest(map_keys(missing)) AS column_name,
           unnest(map_values(missing)) AS is_missing,
           list_sum(map_values(missing)::INTEGER[]) AS n_missing
    FROM flags
)
SELECT source_file, column_name, count(*) AS n_rows, count(*) FILTER (n_missing > 0) AS n_dropped,
       count(*) FILTER (is_missing) AS n_null,
       count(*) FILTER (is_missing AND n_missing = 1) AS n_only_null
FROM cells
GROUP BY source_file, column_name
