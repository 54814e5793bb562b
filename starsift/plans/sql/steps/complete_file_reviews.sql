-- uses: review_files_load
SELECT * FROM review_files_load
WHERE customer_id IS NOT NULL AND review_id IS NOT NULL AND product_id IS NOT NULL
  AND product_parent IS NOT NULL AND product_title IS NOT NULL AND product_category IS NOT NULL
  AND star_rating IS NOT NULL AND review_date IS NOT NULL
