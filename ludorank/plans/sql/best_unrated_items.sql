SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
       item_id, score
FROM ({{all_scores}}) ANTI JOIN item_ratings USING (user_id, item_id)
WHERE item_id IN (SELECT item_id FROM item_catalog WHERE ratings_count > 10)
QUALIFY rank <= 10
