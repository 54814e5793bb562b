-- uses: words
SELECT doc, corpus, place, coalesce(lemma, word) AS word
FROM words LEFT JOIN noun_lemmas ON form = word
