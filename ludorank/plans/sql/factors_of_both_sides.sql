SELECT 'user' AS side, user_id AS id, len(features)::INT AS model_rank, features FROM user_factors
UNION ALL
SELECT 'item', item_id, len(features)::INT, features FROM item_factors
