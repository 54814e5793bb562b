WITH rated AS (
    SELECT *, avg(star_rating) OVER (PARTITION BY source_file) AS prior
    FROM reviews
    WHERE product_parent IS NOT NULL AND product_title IS NOT NULL AND star_rating IS NOT NULL
), scores AS (
    SELECT source_file, prior,
           (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating
    FROM rated
    GROUP BY source_file, product_parent, product_title, prior
    HAVING avg(star_rating) >= 4.5
)
SELECT source_file AS file_name, prior, count(*) AS n_competing, max(bayes_rating) AS top_score
FROM scores
GROUP BY source_file, prior
