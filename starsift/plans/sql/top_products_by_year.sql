-- uses: complete_reviews
WITH rated AS (
    SELECT *, year(review_date)::INTEGER AS review_year,
           avg(star_rating) OVER (PARTITION BY year(review_date)) AS prior
    FROM complete_reviews
)
SELECT review_year, product_category, product_parent, product_title,
       (avg(star_rating) * count(*) + 200 * prior) / (count(*) + 200) AS bayes_rating,
       avg(star_rating) AS avg_rating, count(*) AS n_ratings
FROM rated
GROUP BY review_year, product_category, product_parent, product_title, prior
QUALIFY row_number() OVER (PARTITION BY review_year, product_category
                           ORDER BY bayes_rating DESC, product_parent, product_title) = 1
