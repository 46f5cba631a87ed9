WITH runs AS (
    SELECT run + 1 AS request_no, run * 100 + 1 AS first_id, run * 100 + 100 AS last_id,
           'http://games.example/api/thing?id=' || array_to_string(range(first_id, last_id + 1), ',')
               || '&ratingcomments=1&stats=1&pagesize=100&page=1' AS url
    FROM range(1730) AS numbers(run)
)
SELECT *, url NOT IN (SELECT url FROM raw_responses WHERE status = '200') AS pending
FROM runs
