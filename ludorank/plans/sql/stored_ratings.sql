SELECT rating_id, user_name, user_id, item_id, rating, comment FROM item_ratings
