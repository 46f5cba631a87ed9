WITH relevant AS (
    SELECT DISTINCT user_id, item_id
    FROM ({{typed_rate_events}}) SEMI JOIN user_factors USING (user_id)
    WHERE rating >= 8
), per_user AS (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN ({{best_items_per_user}}) USING (user_id, item_id)
    GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits,
       n_hits / 100 AS precision_at_100, n_hits / n_relevant AS recall_at_100,
       gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_relevant, 100))]) AS ndcg_at_100
FROM per_user
