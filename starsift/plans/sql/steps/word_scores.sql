SELECT doc, corpus, word, min(place) AS first_place,
       count(*) / sum(count(*)) OVER (PARTITION BY doc) AS tf, tf * idf AS score
FROM terms JOIN vocabulary USING (corpus, word)
GROUP BY doc, corpus, word, idf
