-- One row per catalogue row and page of ratings after the first.
SELECT item_id, unnest(range(2, ratings_count // 100 + 2))::INT AS page
FROM item_catalog
WHERE item_type = 'boardgame' AND ratings_count > 100
