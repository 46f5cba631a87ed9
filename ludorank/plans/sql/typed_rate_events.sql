WITH documents AS (
    SELECT DISTINCT event_no, make_timestamp(epoch_us(sent_at)) AS sent_at,
           CASE WHEN json_valid(payload) THEN payload END AS document
    FROM rate_event_log
), checked AS (
    SELECT event_no, sent_at,
           TRY_CAST(document ->> 'entityId' AS BIGINT) AS user_id,
           TRY_CAST(document ->> 'targetEntityId' AS BIGINT) AS item_id,
           TRY_CAST(document ->> '$.properties.rating' AS DOUBLE) AS rating,
           coalesce(
               (document ->> 'event') = 'rate'
               AND (document ->> 'entityType') = 'user'
               AND (document ->> 'targetEntityType') = 'item'
               AND regexp_full_match((document -> 'entityId')::VARCHAR, '"[+-]?[0-9]+"')
               AND regexp_full_match((document -> 'targetEntityId')::VARCHAR, '"[+-]?[0-9]+"')
               AND json_type(document, '$.properties.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating),
               false
           ) AS valid
    FROM documents
)
SELECT event_no, sent_at, valid,
       CASE WHEN valid THEN user_id END AS user_id,
       CASE WHEN valid THEN item_id END AS item_id,
       CASE WHEN valid THEN rating END AS rating
FROM checked
