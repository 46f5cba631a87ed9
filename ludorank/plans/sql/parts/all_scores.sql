-- The saved model's score for every user and item.
SELECT user_id, item_id, list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[]) AS score
FROM user_factors u, item_factors v
