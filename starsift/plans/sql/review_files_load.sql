WITH data_lines AS (
    SELECT file_name, line
    FROM review_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
), split AS (
    -- A quote that opens a field and is never closed takes the rest of the line.
    SELECT file_name,
           CASE WHEN regexp_matches(line, '(^|\t)"[^"]*$')
                THEN list_append(string_split(regexp_replace(line, '"[^"]*$', ''), chr(9))[:-2],
                                 regexp_extract(line, '"([^"]*)$', 1))
                ELSE string_split(line, chr(9)) END AS fields
    FROM data_lines
), unquoted AS (
    SELECT file_name,
           list_transform(fields,
                          lambda x: nullif(regexp_replace(x, '^"([^"]*)"$', '\1'), '')) AS f
    FROM split
), typed AS (
    SELECT *, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+')
                                               THEN try_cast(x AS INTEGER) END) AS n
    FROM unquoted
)
SELECT file_name, f[1] AS marketplace, f[2] AS customer_id, f[3] AS review_id, f[4] AS product_id,
       f[5] AS product_parent, f[6] AS product_title, f[7] AS product_category,
       n[8] AS star_rating, n[9] AS helpful_votes, n[10] AS total_votes, f[11] AS vine,
       f[12] AS verified_purchase, f[13] AS review_headline, f[14] AS review_body,
       CASE WHEN regexp_full_match(f[15], '\d{4}-\d\d-\d\d')
            THEN try_cast(f[15] AS DATE) END AS review_date
FROM typed
