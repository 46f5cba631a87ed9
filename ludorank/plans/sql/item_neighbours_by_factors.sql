WITH items AS (
    SELECT item_id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM item_factors
), pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id,
           list_dot_product(a.vector, b.vector) / (a.norm * b.norm) AS similarity
    FROM items a JOIN items b ON a.item_id <> b.item_id
    WHERE a.norm > 0 AND b.norm > 0
)
SELECT item_id,
       row_number() OVER (
           PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id
       )::INT AS rank,
       neighbor_id, similarity
FROM pairs
QUALIFY rank <= 10
