-- uses: complete_reviews
SELECT avg(star_rating) AS prior FROM complete_reviews
