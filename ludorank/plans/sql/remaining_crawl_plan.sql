WITH pages AS (
    SELECT item_id, page FROM ({{further_pages}})
    EXCEPT
    SELECT unnest(ids), page FROM ({{requests_sent}}) WHERE status = '200'
)
SELECT * FROM ({{batched_requests}})
