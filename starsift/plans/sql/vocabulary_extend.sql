-- uses: stored_texts, usual_vocabulary
SELECT word, token_id, token_id AS saved_id, coalesce(n_occurrences, 0) AS n_occurrences
FROM saved_vocabulary LEFT JOIN word_counts USING (word)
UNION ALL
SELECT word,
       (SELECT coalesce(max(token_id), -1) FROM saved_vocabulary)
           + row_number() OVER (ORDER BY word),
       NULL, n_occurrences
FROM vocabulary ANTI JOIN saved_vocabulary USING (word)
