-- uses: file_labels, review_lines_extract, complete_file_reviews
SELECT file_name, contains(file_name, 'shop') AS selected, category_label, corpus_label,
       (SELECT count(*) FROM review_lines WHERE file_name = f.file_name) AS n_lines,
       (SELECT count(*) FROM review_lines_extract WHERE file_name = f.file_name) AS n_documents,
       (SELECT count(*) FROM review_files_load WHERE file_name = f.file_name) AS n_parsed,
       (SELECT count(*) FROM review_files_load
        WHERE file_name = f.file_name AND product_parent IS NOT NULL
          AND product_title IS NOT NULL AND star_rating IS NOT NULL) AS n_rated,
       (SELECT count(*) FROM complete_file_reviews WHERE file_name = f.file_name) AS n_complete
FROM file_labels AS f
