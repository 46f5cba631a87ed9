-- The raw responses with the ids and the page in their urls.
SELECT *,
       [TRY_CAST(field AS BIGINT)
        FOR field IN string_split(regexp_extract(url, '[?&]id=([^&#]*)', 1), ',')
        IF regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL] AS ids,
       TRY_CAST(regexp_extract(url, '[?&]page=([+-]?[0-9]+)([&#]|$)', 1) AS INT) AS page
FROM raw_responses
