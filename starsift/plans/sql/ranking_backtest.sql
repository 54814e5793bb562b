-- uses: complete_reviews
WITH dated AS (SELECT *, year(review_date)::INT AS review_year FROM complete_reviews),
earlier AS (
    SELECT y.review_year, product_category, product_parent, product_title,
           count(*) AS n, avg(star_rating) AS average,
           sum(sum(star_rating)) OVER same_year / sum(count(*)) OVER same_year AS prior
    FROM (SELECT DISTINCT review_year FROM dated) y JOIN dated d ON d.review_year < y.review_year
    GROUP BY y.review_year, product_category, product_parent, product_title
    WINDOW same_year AS (PARTITION BY y.review_year)
)
SELECT review_year, product_category, count(n) AS n_tested,
       count(DISTINCT (product_parent, product_title)) FILTER (n IS NOT NULL) AS n_products,
       count(*) - count(n) AS n_untested,
       sqrt(avg((star_rating - (average * n + 200 * prior) / (n + 200)) ** 2)) AS rmse_bayes,
       sqrt(avg((star_rating - average) ** 2)) AS rmse_average,
       sqrt(avg((star_rating - prior) ** 2)) AS rmse_prior
FROM dated LEFT JOIN earlier USING (review_year, product_category, product_parent, product_title)
GROUP BY review_year, product_category
HAVING count(n) > 0
