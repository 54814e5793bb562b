-- defines: vocabulary
-- uses: word_counts
SELECT * FROM word_counts WHERE n_occurrences >= 500 AND n_documents >= 50
