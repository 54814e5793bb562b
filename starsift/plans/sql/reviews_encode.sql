-- uses: file_texts, terms
SELECT review_id, coalesce(string_agg(token_id, ' ' ORDER BY place), '') AS token_ids
FROM texts LEFT JOIN terms USING (doc) LEFT JOIN saved_vocabulary USING (word)
GROUP BY doc, review_id
