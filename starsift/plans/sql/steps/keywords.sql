-- uses: word_scores
SELECT *, row_number() OVER (PARTITION BY doc ORDER BY score DESC, first_place) AS choice
FROM word_scores
QUALIFY choice <= 10
