-- uses: stored_texts, word_counts
WITH settings AS (
    SELECT *, unnest([5, 50, 100]) AS min_documents
    FROM (SELECT unnest([20, 100, 500, 2500]) AS min_occurrences)
)
SELECT min_occurrences, min_documents, count(DISTINCT word) AS n_words,
       count(word) AS n_occurrences,
       count(word) / nullif((SELECT count(*) FROM terms), 0) AS coverage,
       (SELECT count(*) FROM texts) - count(DISTINCT doc) AS n_empty
FROM settings
LEFT JOIN word_counts ON n_occurrences >= min_occurrences AND n_documents >= min_documents
LEFT JOIN terms USING (word)
GROUP BY min_occurrences, min_documents
