SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
       item_id, score
FROM ({{all_scores}})
QUALIFY rank <= 100
