-- uses: complete_reviews
SELECT customer_id, review_id, product_id, product_parent, product_title, product_category,
       star_rating, review_date
FROM complete_reviews
