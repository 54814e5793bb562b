-- DuckDB has no case folding; the replacements cover dotted I, sharp s, final sigma and ligatures.
WITH folded AS (
    SELECT doc, corpus, lower(replace(review_body, 'İ', 'i' || chr(775)))
        .replace('ß', 'ss').replace('ς', 'σ').replace('ﬀ', 'ff').replace('ﬁ', 'fi')
        .replace('ﬂ', 'fl').replace('ﬃ', 'ffi').replace('ﬄ', 'ffl') AS body
    FROM texts
), split AS (
    SELECT doc, corpus, body
        .regexp_replace('(?:n''t|''(?:s|m|d|ll|re|ve))(?:''(?:s|m|d|ll|re|ve))*([^\pL\pN_]|$)',
                        ' \1', 'g')
        .regexp_replace('[\t-\r\x85\pZ,:;@#$%&?!*"()\[\]{}<>]|--|\.{2,}', ' ', 'g')
        .regexp_replace('\.( |$)', ' ', 'g')
        .string_split(' ') AS pieces
    FROM folded
), placed AS (
    SELECT doc, corpus, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place FROM split
)
SELECT * FROM placed WHERE regexp_full_match(word, '\pL+')
