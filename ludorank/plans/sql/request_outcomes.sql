SELECT request_id, names.user_id, r.item_id,
       CASE WHEN names.user_id IS NULL THEN 'unknown_name'
            WHEN u.features IS NULL THEN 'cold_user'
            WHEN v.features IS NULL THEN 'cold_item'
            ELSE 'ok' END AS outcome,
       list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[]) AS prediction
FROM score_requests r
LEFT JOIN ({{stored_user_ids}}) names USING (user_name)
LEFT JOIN user_factors u ON u.user_id = names.user_id
LEFT JOIN item_factors v ON v.item_id = r.item_id
