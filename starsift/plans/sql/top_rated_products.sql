-- uses: product_scores
SELECT * FROM product_scores WHERE avg_rating >= 4.5
