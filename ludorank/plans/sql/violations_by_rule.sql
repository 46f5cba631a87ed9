WITH named AS (
    SELECT * FROM item_ratings WHERE user_name IS NOT NULL AND user_id IS NOT NULL
)
SELECT 'null_id' AS rule, count(*) AS n_rows, min(rating_id) AS first_rating_id
FROM item_ratings WHERE user_id IS NULL OR item_id IS NULL
UNION ALL
SELECT 'null_rating', count(*), min(rating_id) FROM item_ratings WHERE rating IS NULL
UNION ALL
SELECT 'out_of_range', count(*), min(rating_id) FROM item_ratings WHERE rating < 1 OR rating > 10
UNION ALL
SELECT 'bad_name', count(*), min(rating_id)
FROM item_ratings WHERE user_name IS NULL OR user_name = '' OR length(user_name) > 100
UNION ALL
SELECT 'unknown_item', count(*), min(rating_id)
FROM item_ratings ANTI JOIN item_catalog USING (item_id) WHERE item_id IS NOT NULL
UNION ALL
SELECT 'repeated_pair', count(*), min(rating_id)
FROM (
    SELECT rating_id FROM item_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rating_id) > 1
)
UNION ALL
SELECT 'id_clash', count(*), min(rating_id)
FROM named
WHERE user_name IN (SELECT user_name FROM named GROUP BY ALL HAVING count(DISTINCT user_id) > 1)
   OR user_id IN (SELECT user_id FROM named GROUP BY ALL HAVING count(DISTINCT user_name) > 1)
