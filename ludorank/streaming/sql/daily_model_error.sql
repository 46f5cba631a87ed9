WITH scored AS (
    SELECT sent_at::DATE AS event_date,
           rating - list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[]) AS error
    FROM ({{typed_rate_events}})
    LEFT JOIN user_factors u USING (user_id)
    LEFT JOIN item_factors v USING (item_id)
    WHERE valid
)
SELECT event_date, count(*) AS n_events, count(error) AS n_scored,
       (n_events - n_scored) / n_events AS cold_share, avg(error * error) AS mse
FROM scored
GROUP BY event_date
