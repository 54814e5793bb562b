-- defines: texts
SELECT row_number() OVER () AS doc, '' AS corpus, * FROM reviews WHERE star_rating = 5
