-- uses: encoded_idf
SELECT review_id, token_id, min(place)::INTEGER AS first_position, count(*)::INTEGER AS term_count,
       count(*) / sum(count(*)) OVER (PARTITION BY doc) AS tf, tf * idf AS tfidf
FROM encoded_tokens JOIN encoded_idf USING (token_id)
GROUP BY doc, review_id, token_id, idf
