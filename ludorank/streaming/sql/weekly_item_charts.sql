WITH counts AS (
    SELECT date_trunc('day', sent_at)::TIMESTAMP - to_days(back::INT) AS window_start, item_id,
           count(*) AS n_events, avg(rating) AS mean_rating
    FROM (SELECT *, unnest(range(7)) AS back FROM ({{typed_rate_events}}) WHERE valid)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_events DESC, item_id)::INT AS rank,
       item_id, n_events, mean_rating
FROM counts
QUALIFY rank <= 10
