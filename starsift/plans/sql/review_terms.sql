-- uses: stored_texts, terms
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY place), '') AS terms,
       count(word)::INTEGER AS n_terms
FROM texts LEFT JOIN terms USING (doc)
GROUP BY doc, review_id
