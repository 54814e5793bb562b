-- uses: stored_texts, terms
WITH uses AS (
    SELECT product_category, year(review_date)::INTEGER AS review_year, doc, word, token_id
    FROM texts LEFT JOIN terms USING (doc) LEFT JOIN saved_vocabulary USING (word)
    WHERE product_category IS NOT NULL AND review_date IS NOT NULL
), commonest AS (
    SELECT product_category, review_year, word AS top_unknown
    FROM uses
    WHERE word IS NOT NULL AND token_id IS NULL
    GROUP BY product_category, review_year, word
    QUALIFY row_number() OVER (
        PARTITION BY product_category, review_year ORDER BY count(*) DESC, word) = 1
)
SELECT product_category, review_year, count(DISTINCT doc) AS n_reviews, count(word) AS n_terms,
       count(word) - count(token_id) AS n_unknown,
       n_reviews - count(DISTINCT doc) FILTER (token_id IS NOT NULL) AS n_empty, top_unknown
FROM uses LEFT JOIN commonest USING (product_category, review_year)
GROUP BY product_category, review_year, top_unknown
