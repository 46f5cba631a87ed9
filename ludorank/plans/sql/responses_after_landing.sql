SELECT raw_id, NULL::BIGINT AS fetch_id, url, status, body FROM raw_responses
UNION ALL
SELECT (SELECT coalesce(max(raw_id), 0) FROM raw_responses) + row_number() OVER (ORDER BY fetch_id),
       fetch_id, url, status, body
FROM ({{landed_outcomes}})
