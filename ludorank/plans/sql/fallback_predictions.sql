WITH complete AS ({{complete_ratings}}), options AS (
    SELECT request_id, prediction AS model,
           (SELECT avg(rating::DOUBLE) FROM complete c WHERE c.item_id = r.item_id) AS item_mean,
           (SELECT avg(rating::DOUBLE) FROM complete c WHERE c.user_id = r.user_id) AS user_mean,
           (SELECT avg(rating::DOUBLE) FROM complete) AS global_mean
    FROM ({{request_outcomes}}) r
)
SELECT request_id,
       CASE WHEN model IS NOT NULL THEN 'model'
            WHEN item_mean IS NOT NULL THEN 'item_mean'
            WHEN user_mean IS NOT NULL THEN 'user_mean'
            WHEN global_mean IS NOT NULL THEN 'global_mean'
            ELSE 'none' END AS source,
       coalesce(model, item_mean, user_mean, global_mean) AS prediction
FROM options
