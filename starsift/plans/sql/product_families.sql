WITH RECURSIVE variants AS (
    SELECT DISTINCT product_id, product_parent FROM reviews WHERE product_parent IS NOT NULL
), links AS (
    SELECT DISTINCT a.product_parent AS relative, b.product_parent AS next
    FROM variants AS a JOIN variants AS b USING (product_id)
), reachable AS (
    SELECT product_parent, product_parent AS relative FROM variants
    UNION
    SELECT product_parent, next FROM reachable JOIN links USING (relative)
), members AS (
    SELECT product_parent, min(relative) AS family_id FROM reachable GROUP BY product_parent
), families AS (
    SELECT family_id, count(DISTINCT product_parent) AS n_parents,
           count(star_rating) AS n_ratings, avg(star_rating) AS avg_rating
    FROM members JOIN reviews USING (product_parent)
    GROUP BY family_id
)
SELECT * FROM members JOIN families USING (family_id)
