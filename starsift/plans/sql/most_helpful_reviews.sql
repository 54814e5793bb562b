SELECT product_parent, if(star_rating >= 4, 'favourable', 'critical') AS side, review_id,
       star_rating, helpful_votes, total_votes,
       (helpful_votes::BIGINT + 1) / (total_votes::BIGINT + 2) AS helpfulness
FROM reviews
WHERE product_parent IS NOT NULL AND review_id IS NOT NULL AND star_rating BETWEEN 1 AND 5
  AND total_votes >= 1 AND helpful_votes BETWEEN 0 AND total_votes
QUALIFY row_number() OVER (PARTITION BY product_parent, side
                           ORDER BY helpfulness DESC, total_votes DESC, review_id, star_rating) = 1
