-- uses: file_texts, usual_vocabulary
SELECT word, row_number() OVER (ORDER BY word) - 1 AS token_id, n_occurrences, n_documents
FROM vocabulary
