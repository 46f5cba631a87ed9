WITH listed AS (
    SELECT item_id, count(rank) AS n_lists, avg(rank) AS mean_rank
    FROM item_factors
    LEFT JOIN (SELECT * FROM ({{best_items_per_user}}) WHERE rank <= 10) USING (item_id)
    GROUP BY item_id
)
SELECT item_id, count(DISTINCT user_id) AS n_raters, n_lists, mean_rank
FROM listed LEFT JOIN ({{complete_ratings}}) USING (item_id)
GROUP BY item_id, n_lists, mean_rank
