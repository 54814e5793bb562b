WITH dated AS (
    SELECT product_category AS category, year(review_date)::INTEGER AS written, star_rating
    FROM reviews
    WHERE product_category IS NOT NULL AND review_date IS NOT NULL
)
SELECT ['category_year', 'category', 'year', 'total'][grouping(category, written) + 1] AS level,
       coalesce(category, 'ALL') AS product_category, coalesce(written, -1) AS review_year,
       count(*) AS n_reviews,
       count(*) FILTER (star_rating = 1) AS stars_1, count(*) FILTER (star_rating = 2) AS stars_2,
       count(*) FILTER (star_rating = 3) AS stars_3, count(*) FILTER (star_rating = 4) AS stars_4,
       count(*) FILTER (star_rating = 5) AS stars_5,
       count(*) FILTER (coalesce(star_rating, 0) NOT BETWEEN 1 AND 5) AS stars_other,
       avg(star_rating) AS avg_rating
FROM dated
GROUP BY CUBE (category, written)
HAVING count(*) > 0
