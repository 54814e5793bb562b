-- uses: stored_texts, words
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS words
FROM texts LEFT JOIN words USING (doc)
GROUP BY doc, review_id
