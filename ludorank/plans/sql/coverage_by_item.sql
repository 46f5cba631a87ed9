WITH games AS (
    SELECT item_id, max(ratings_count) AS declared
    FROM item_catalog WHERE item_type = 'boardgame' GROUP BY item_id
), stored AS (
    SELECT item_id, count(*) AS stored_rows, count(DISTINCT user_id) AS raters
    FROM item_ratings WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, declared, coalesce(stored_rows, 0) AS n_rows, coalesce(raters, 0) AS n_raters,
       declared - n_raters AS n_missing,
       CASE sign(n_missing) WHEN 1 THEN 'short' WHEN 0 THEN 'complete' WHEN -1 THEN 'over'
            ELSE 'undeclared' END AS coverage
FROM games FULL JOIN stored USING (item_id)
