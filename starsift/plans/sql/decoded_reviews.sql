-- uses: encoded_tokens
SELECT review_id, string_agg(word, ' ' ORDER BY place) AS words
FROM encoded_tokens JOIN saved_vocabulary USING (token_id)
GROUP BY doc, review_id
