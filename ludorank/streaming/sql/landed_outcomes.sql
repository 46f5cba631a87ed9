SELECT DISTINCT fetch_id, url,
       coalesce(error_text, http_code::VARCHAR, 'unknown') AS status,
       CASE WHEN error_text IS NULL AND http_code = 200 THEN body END AS body,
       make_timestamp(epoch_us(finished_at)) AS finished_at
FROM fetch_outcomes
