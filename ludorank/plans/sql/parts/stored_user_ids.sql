-- Each stored name with the id on its earliest row that has one.
SELECT user_name, arg_min(user_id, rating_id) AS user_id
FROM item_ratings
WHERE user_name IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_name
