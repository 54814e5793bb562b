-- uses: terms
WITH sizes AS (SELECT corpus, count(*) AS corpus_size FROM texts GROUP BY corpus)
SELECT corpus, word, count(*) AS n_occurrences, count(DISTINCT doc) AS n_documents,
       ln(corpus_size / count(DISTINCT doc)) AS idf
FROM terms JOIN sizes USING (corpus)
GROUP BY corpus, word, corpus_size
