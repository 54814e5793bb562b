-- uses: complete_reviews
WITH rated AS (
    SELECT *, avg(star_rating) OVER (PARTITION BY product_category) AS prior FROM complete_reviews
), scores AS (
    SELECT product_category, product_parent, product_title,
           (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating,
           avg(star_rating) AS avg_rating, count(*) AS n_ratings
    FROM rated
    GROUP BY product_category, product_parent, product_title, prior
), sides AS (
    SELECT *, unnest(['best', 'worst']) AS side FROM scores
)
SELECT product_category, side,
       row_number() OVER (
           PARTITION BY product_category, side
           ORDER BY if(side = 'best', -bayes_rating, bayes_rating), product_parent, product_title
       )::INTEGER AS position,
       product_parent, product_title, bayes_rating, avg_rating, n_ratings
FROM sides
QUALIFY position <= 10
