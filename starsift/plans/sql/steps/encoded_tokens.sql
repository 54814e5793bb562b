WITH documents AS (
    SELECT row_number() OVER () AS doc, review_id,
           list_filter(string_split(token_ids, ' '),
                       lambda piece: regexp_full_match(piece, '[0-9]{1,18}')) AS ids
    FROM encoded_reviews
)
SELECT doc, review_id, unnest(ids)::BIGINT AS token_id, generate_subscripts(ids, 1) AS place
FROM documents
