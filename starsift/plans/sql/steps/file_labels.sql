SELECT DISTINCT file_name,
       nullif(regexp_extract(file_name, '_us_(.*)_v1_', 1), '') AS category_label,
       if(contains(file_name, '_'), string_split(file_name, '_')[4], 'ALL') AS corpus_label
FROM review_lines
