-- uses: five_star_texts_per_file, usual_vocabulary, clouds, file_labels
SELECT file_name, corpus_label, word, votes FROM clouds JOIN file_labels ON file_name = corpus
