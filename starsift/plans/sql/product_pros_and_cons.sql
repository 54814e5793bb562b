-- uses: stored_texts, usual_vocabulary, keywords
SELECT product_parent, if(star_rating >= 4, 'pros', 'cons') AS side,
       row_number() OVER (PARTITION BY product_parent, side
                          ORDER BY count(*) DESC, word)::INTEGER AS position,
       word, count(*) AS votes
FROM texts JOIN keywords USING (doc)
WHERE product_parent IS NOT NULL AND star_rating IN (1, 2, 4, 5)
GROUP BY product_parent, side, word
QUALIFY position <= 5
