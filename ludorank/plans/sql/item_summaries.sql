SELECT item_id, count(*) AS n_raters, avg(rating::DOUBLE) AS mean_rating,
       stddev_pop(rating::DOUBLE) AS stddev_rating, median(rating::DOUBLE) AS median_rating,
       count(*) FILTER (comment <> '') AS n_comments
FROM ({{current_ratings}})
GROUP BY item_id
