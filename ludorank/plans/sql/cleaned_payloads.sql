-- Category C is written as "none of the others", which includes the unassigned code points.
WITH steps AS (
    SELECT raw_id, body, ltrim(body, '.') AS undotted,
           regexp_replace(undotted, '[^\pL\pM\pN\pP\pS\pZ]', '', 'g') AS clean_body
    FROM raw_responses
    WHERE status = '200'
)
SELECT raw_id, clean_body,
       (length(body) - length(undotted))::INT AS n_dots,
       (length(undotted) - length(clean_body))::INT AS n_unprintable
FROM steps
