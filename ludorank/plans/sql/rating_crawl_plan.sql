WITH pages AS ({{further_pages}})
SELECT * FROM ({{batched_requests}})
