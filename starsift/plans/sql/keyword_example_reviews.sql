-- uses: stored_texts, usual_vocabulary, word_scores
SELECT word, product_category,
       row_number() OVER (PARTITION BY word, product_category
                          ORDER BY max(tf) DESC, review_id)::INTEGER AS position,
       review_id, max(score) AS score
FROM texts JOIN word_scores USING (doc)
WHERE review_id IS NOT NULL AND product_category IS NOT NULL
GROUP BY word, product_category, review_id
QUALIFY position <= 3
