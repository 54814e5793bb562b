-- uses: product_scores
WITH titles AS (
    SELECT product_category, product_parent,
           first(product_title ORDER BY n_ratings DESC, product_title) AS product_title,
           count(*) AS n_titles
    FROM product_scores
    GROUP BY product_category, product_parent
), parents AS (
    SELECT product_category, product_parent,
           (avg(star_rating) * count(*) + 200 * (SELECT prior FROM overall_prior))
               / (count(*) + 200) AS bayes_rating,
           avg(star_rating) AS avg_rating, count(*) AS n_ratings
    FROM complete_reviews
    GROUP BY product_category, product_parent
)
SELECT *, rank() OVER (PARTITION BY product_category ORDER BY bayes_rating DESC) AS category_rank
FROM titles JOIN parents USING (product_category, product_parent)
