-- uses: file_texts, usual_vocabulary, clouds
SELECT position, word, votes FROM clouds
