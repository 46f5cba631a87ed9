-- The stored ratings that have a user, an item and a rating.
SELECT * FROM item_ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
