WITH attempts AS (
    SELECT DISTINCT *, coalesce(error_text IS NULL AND http_code = 200, false) AS ok
    FROM fetch_outcomes
)
SELECT date_trunc('hour', make_timestamp(epoch_us(finished_at))) AS hour_start,
       count(*) AS n_attempts,
       count(*) FILTER (ok) AS n_ok,
       count(*) FILTER (NOT ok AND error_text IS NULL) AS n_refused,
       count(error_text) AS n_errors,
       coalesce(sum(strlen(body)) FILTER (ok), 0)::BIGINT AS ok_bytes,
       (n_errors + n_refused) / n_attempts AS failure_rate
FROM attempts
GROUP BY hour_start
