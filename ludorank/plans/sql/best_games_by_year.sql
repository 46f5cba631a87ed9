WITH rated AS (
    SELECT item_id, count(*) AS n_raters, avg(rating::DOUBLE) AS mean_rating
    FROM ({{current_ratings}}) GROUP BY item_id HAVING count(*) > 10
), entrants AS (
    SELECT year_published, item_id, min(item_name) AS item_name
    FROM item_catalog
    WHERE item_type = 'boardgame' AND regexp_full_match(year_published, '[0-9]{4}')
    GROUP BY ALL
)
SELECT year_published,
       row_number() OVER (
           PARTITION BY year_published ORDER BY round(mean_rating, 9) DESC, item_id
       )::INT AS rank,
       item_id, item_name, n_raters, mean_rating
FROM entrants JOIN rated USING (item_id)
QUALIFY rank <= 10
