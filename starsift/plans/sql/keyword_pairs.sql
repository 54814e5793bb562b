-- uses: stored_texts, usual_vocabulary, keywords
WITH voted AS (SELECT doc, word, count(*) OVER (PARTITION BY word) AS votes FROM keywords)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_together,
       a.votes AS votes_a, b.votes AS votes_b,
       count(*) * (SELECT count(*) FROM texts) / (a.votes * b.votes) AS lift
FROM voted AS a JOIN voted AS b USING (doc)
WHERE a.word < b.word
GROUP BY a.word, b.word, a.votes, b.votes
HAVING count(*) >= 5
