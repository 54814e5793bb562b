-- uses: product_scores
SELECT * FROM product_scores
QUALIFY row_number() OVER (
    PARTITION BY product_category ORDER BY bayes_rating DESC, product_parent, product_title) = 1
