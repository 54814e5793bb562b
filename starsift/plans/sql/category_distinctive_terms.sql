-- uses: stored_texts, terms
WITH categorised AS (
    SELECT doc, product_category, count(*) OVER (PARTITION BY product_category) AS size,
           count(*) OVER () AS total
    FROM texts
    WHERE product_category IS NOT NULL
), counts AS (
    SELECT product_category, word, size, total, count(DISTINCT doc) AS n_inside,
           (sum(n_inside) OVER (PARTITION BY word) - n_inside)::BIGINT AS n_outside
    FROM categorised JOIN terms USING (doc)
    GROUP BY product_category, word, size, total
)
SELECT product_category,
       row_number() OVER (PARTITION BY product_category
                          ORDER BY n_inside / (n_outside + 1) DESC, word)::INTEGER AS position,
       word, n_inside, n_outside, n_inside / (n_outside + 1) * ((total - size + 1) / size) AS lift
FROM counts
WHERE n_inside >= 5
QUALIFY position <= 20
