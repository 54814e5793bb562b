-- uses: stored_texts, word_counts
SELECT word, n_occurrences, n_documents, n_occurrences >= 500 AND n_documents >= 50 AS in_vocabulary
FROM word_counts
