-- uses: texts_per_category_and_rating, wide_vocabulary, clouds
SELECT corpus.product_category, corpus.rating, position, word, votes FROM clouds
