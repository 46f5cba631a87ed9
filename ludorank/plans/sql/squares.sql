SELECT id, id * id AS square FROM (SELECT row_number() OVER () AS id FROM item_ratings)
