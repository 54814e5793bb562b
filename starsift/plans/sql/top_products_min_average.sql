-- uses: file_product_scores
SELECT * FROM file_product_scores
WHERE avg_rating >= 4.5
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent, product_title) = 1
