-- uses: stored_texts, terms
SELECT review_id, word, count(*)::INTEGER AS term_count
FROM texts JOIN terms USING (doc)
GROUP BY doc, review_id, word
