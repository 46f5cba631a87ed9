-- The numbered requests for the rows of `pages`.
SELECT row_number() OVER (ORDER BY page DESC, batch_no) AS request_no,
       page, batch_no, count(*)::INT AS n_ids,
       'http://games.example/api/thing?id=' || string_agg(item_id::VARCHAR, ',' ORDER BY item_id)
           || '&ratingcomments=1&stats=0&pagesize=100&page=' || page AS url
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY page ORDER BY item_id) + 99) // 100)::INT AS batch_no
    FROM pages
)
GROUP BY page, batch_no
