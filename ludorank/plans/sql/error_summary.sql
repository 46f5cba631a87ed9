SELECT (SELECT count(*) FROM ({{complete_ratings}})) AS n_ratings, count(*) AS n_scored,
       avg(error * error) AS mse, sqrt(mse) AS rmse,
       0 - coalesce(sum(error * error), 0) AS negative_sse
FROM ({{scored_ratings}})
