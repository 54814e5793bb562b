-- uses: keywords
SELECT corpus,
       row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, word)::INTEGER AS position,
       word, count(*) AS votes
FROM keywords
GROUP BY corpus, word
QUALIFY position <= 500
