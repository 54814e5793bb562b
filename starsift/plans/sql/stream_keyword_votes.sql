-- uses: stored_and_delivered_texts, usual_vocabulary
WITH scores AS (
    SELECT doc, word, min(place) AS first_place,
           count(*) / sum(count(*)) OVER (PARTITION BY doc) * idf AS score
    FROM terms JOIN vocabulary USING (word)
    WHERE terms.corpus = 'delivered' AND vocabulary.corpus = 'stored'
    GROUP BY doc, word, idf
), chosen AS (
    SELECT doc, word FROM scores
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY score DESC, first_place) <= 10
)
SELECT product_category, word, count(*) AS votes
FROM chosen JOIN texts USING (doc)
WHERE product_category IS NOT NULL
GROUP BY product_category, word
