-- uses: stored_texts, lemmas
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS lemmas
FROM texts LEFT JOIN lemmas USING (doc)
GROUP BY doc, review_id
