-- uses: stored_texts, usual_vocabulary, keywords
WITH dated AS (
    SELECT doc, year(review_date)::INTEGER AS review_year,
           count(*) OVER (PARTITION BY year(review_date)) AS size
    FROM texts
    WHERE review_date IS NOT NULL
), shares AS (
    SELECT review_year, word, count(*) AS votes, count(*) / size AS share
    FROM dated JOIN keywords USING (doc)
    GROUP BY review_year, word, size
)
SELECT this.*,
       CASE WHEN this.review_year - 1 IN (SELECT review_year FROM dated)
            THEN coalesce(previous.share, 0) END AS previous_share
FROM shares AS this
LEFT JOIN shares AS previous
  ON previous.word = this.word AND previous.review_year = this.review_year - 1
