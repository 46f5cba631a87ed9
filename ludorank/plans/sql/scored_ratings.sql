SELECT rating_id, user_id, item_id, rating,
       list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[]) AS prediction,
       rating::DOUBLE - prediction AS error
FROM item_ratings
JOIN user_factors u USING (user_id)
JOIN item_factors v USING (item_id)
WHERE rating IS NOT NULL
