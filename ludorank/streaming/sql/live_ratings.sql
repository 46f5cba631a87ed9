SELECT * FROM (
    SELECT user_id, item_id, rating::FLOAT AS rating, event_no, sent_at
    FROM ({{typed_rate_events}}) WHERE valid
    UNION ALL
    SELECT user_id, item_id, rating, NULL, NULL FROM ({{current_ratings}})
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY sent_at DESC NULLS LAST, event_no DESC
) = 1
