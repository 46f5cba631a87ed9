WITH banded AS (
    SELECT rating_id,
           pow(10, floor(log10(count(*) OVER (PARTITION BY user_id))))::BIGINT AS user_band,
           pow(10, floor(log10(count(*) OVER (PARTITION BY item_id))))::BIGINT AS item_band
    FROM ({{complete_ratings}})
)
SELECT user_band, item_band, count(*) AS n_ratings, count(error) AS n_scored,
       avg(error * error) AS mse, avg(abs(error)) AS mae
FROM banded LEFT JOIN ({{scored_ratings}}) USING (rating_id)
GROUP BY ALL
