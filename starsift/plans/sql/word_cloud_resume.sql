-- uses: keyword_votes_from_encoded
SELECT row_number() OVER (ORDER BY votes DESC, word NULLS LAST, token_id)::INTEGER AS position,
       token_id, word, votes
FROM keyword_votes_from_encoded LEFT JOIN saved_vocabulary USING (token_id)
ORDER BY 1
LIMIT 500
