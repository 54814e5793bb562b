-- uses: encoded_tokens
SELECT token_id, count(DISTINCT doc) AS n_documents,
       ln((SELECT count(*) FROM encoded_reviews) / count(DISTINCT doc)) AS idf
FROM encoded_tokens
GROUP BY token_id
