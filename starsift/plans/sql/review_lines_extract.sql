WITH split AS (SELECT *, string_split(line, chr(9)) AS f FROM review_lines)
SELECT file_name, line_no, f[3] AS review_id,
       CASE WHEN regexp_full_match(f[8], ' *[+-]?[0-9]+ *')
            THEN try_cast(f[8] AS INTEGER) END AS star_rating,
       f[-2] AS review_body
FROM split
WHERE len(f) >= 3 AND NOT starts_with(line, 'marketplace')
