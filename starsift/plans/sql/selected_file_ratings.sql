-- uses: review_files_load, file_labels
SELECT file_name, category_label AS product_category, product_parent, product_title, star_rating
FROM review_files_load JOIN file_labels USING (file_name)
WHERE contains(file_name, 'shop') AND product_parent IS NOT NULL AND product_title IS NOT NULL
  AND star_rating IS NOT NULL
