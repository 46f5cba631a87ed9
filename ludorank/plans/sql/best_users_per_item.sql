SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
       user_id, score
FROM ({{all_scores}}) ANTI JOIN item_ratings USING (user_id, item_id)
QUALIFY rank <= 100
