SELECT item_id, count(*) AS approx_rows, (SELECT count(item_id) FROM item_ratings) AS n_total
FROM item_ratings
WHERE item_id IS NOT NULL
GROUP BY item_id
HAVING count(*) * 500 >= (SELECT count(item_id) FROM item_ratings)
