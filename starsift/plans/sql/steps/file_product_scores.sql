-- uses: complete_file_reviews
SELECT product_category, product_parent, product_title,
       (avg(star_rating) * count(*) + 200 * (SELECT avg(star_rating) FROM complete_file_reviews))
           / (count(*) + 200) AS bayes_rating,
       avg(star_rating) AS avg_rating, count(*) AS n_ratings
FROM complete_file_reviews
GROUP BY product_category, product_parent, product_title
