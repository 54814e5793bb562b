-- uses: stored_texts, usual_vocabulary
WITH rated AS (
    SELECT doc, product_category, star_rating,
           avg(star_rating) OVER (PARTITION BY product_category) AS prior
    FROM texts
    WHERE product_category IS NOT NULL AND star_rating IS NOT NULL
), used AS (
    SELECT DISTINCT doc, word FROM terms SEMI JOIN vocabulary USING (word)
)
SELECT product_category, word, count(*) AS n_reviews, avg(star_rating) AS avg_rating, prior,
       (avg_rating * n_reviews + 200 * prior) / (n_reviews + 200) AS bayes_rating
FROM rated JOIN used USING (doc)
GROUP BY product_category, word, prior
