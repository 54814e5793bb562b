-- uses: stored_texts, usual_vocabulary, keywords
SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY choice), '') AS keywords,
       max(score) AS top_score
FROM texts LEFT JOIN keywords USING (doc)
GROUP BY doc, review_id
