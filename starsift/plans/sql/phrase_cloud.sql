-- uses: stored_texts, terms
WITH phrases AS (
    SELECT doc, place, word || ' ' || lead(word) OVER (PARTITION BY doc ORDER BY place) AS phrase
    FROM terms
), kept AS (
    SELECT phrase, ln((SELECT count(*) FROM texts) / count(DISTINCT doc)) AS idf
    FROM phrases
    GROUP BY phrase
    HAVING count(*) >= 20 AND count(DISTINCT doc) >= 5
), scores AS (
    SELECT doc, phrase, min(place) AS first_place,
           count(*) / sum(count(*)) OVER (PARTITION BY doc) * idf AS score
    FROM phrases JOIN kept USING (phrase)
    GROUP BY doc, phrase, idf
), chosen AS (
    SELECT phrase FROM scores
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY score DESC, first_place) <= 10
)
SELECT row_number() OVER (ORDER BY count(*) DESC, phrase)::INTEGER AS position, phrase,
       count(*) AS votes
FROM chosen
GROUP BY phrase
QUALIFY position <= 500
