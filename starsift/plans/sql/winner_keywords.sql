-- uses: top_products, stored_texts, usual_vocabulary, keywords
SELECT product_category, product_parent, product_title, bayes_rating,
       row_number() OVER (PARTITION BY product_category
                          ORDER BY count(*) DESC, word)::INTEGER AS position,
       word, count(*) AS votes
FROM top_products
JOIN texts USING (product_category, product_parent, product_title)
JOIN keywords USING (doc)
WHERE customer_id IS NOT NULL AND review_id IS NOT NULL AND product_id IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
GROUP BY product_category, product_parent, product_title, bayes_rating, word
QUALIFY position <= 20
