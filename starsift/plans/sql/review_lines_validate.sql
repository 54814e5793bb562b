WITH split AS (SELECT *, string_split(line, chr(9)) AS f FROM review_lines WHERE line_no <> 1)
SELECT file_name, line_no,
       CASE WHEN starts_with(line, 'marketplace') THEN 'repeated_header'
            WHEN len(f) <> 15 THEN 'field_count'
            WHEN regexp_matches(line, '(^|\t)"[^"\t]*(\t|$)') THEN 'open_quote'
            WHEN list_contains(f[2:8], '') OR f[15] = '' THEN 'missing_value'
            WHEN f[8] NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[15], '\d{4}-\d\d-\d\d') OR starts_with(f[15], '0000')
                 OR try_cast(f[15] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(f[9], '\d{0,9}') OR NOT regexp_full_match(f[10], '\d{0,9}')
                 OR try_cast(f[9] AS INTEGER) > try_cast(f[10] AS INTEGER) THEN 'bad_votes'
       END AS reason,
       line
FROM split
WHERE reason IS NOT NULL
