SELECT user_id, item_id, rating_id, rating, comment,
       count(*) OVER pair AS n_versions,
       min(rating) OVER pair <> max(rating) OVER pair AS was_changed
FROM ({{complete_ratings}})
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY rating_id = max(rating_id) OVER pair
