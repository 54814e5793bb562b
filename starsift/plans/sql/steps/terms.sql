-- uses: lemmas
SELECT * FROM lemmas WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words)
