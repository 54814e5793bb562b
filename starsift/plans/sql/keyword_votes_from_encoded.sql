-- uses: encoded_idf
WITH scores AS (
    SELECT doc, token_id, min(place) AS first_place,
           count(*) / sum(count(*)) OVER (PARTITION BY doc) * idf AS score
    FROM encoded_tokens JOIN encoded_idf USING (token_id)
    GROUP BY doc, token_id, idf
), chosen AS (
    SELECT token_id FROM scores
    QUALIFY row_number() OVER (PARTITION BY doc ORDER BY score DESC, first_place) <= 10
)
SELECT row_number() OVER (ORDER BY count(*) DESC, token_id) AS position, token_id, count(*) AS votes
FROM chosen
GROUP BY token_id
