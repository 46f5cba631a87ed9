SELECT user_id, count(*) AS n_items, avg(rating::DOUBLE) AS mean_rating, avg(item_mean) AS crowd_mean,
       first(item_id ORDER BY rating DESC, item_id) AS favorite_item_id
FROM (
    SELECT *, avg(rating::DOUBLE) OVER (PARTITION BY item_id) AS item_mean FROM ({{current_ratings}})
)
GROUP BY user_id
