WITH matrix AS (
    SELECT user_id, item_id, rating::DOUBLE AS entry,
           sqrt(sum(entry * entry) OVER (PARTITION BY item_id)) AS norm
    FROM ({{current_ratings}})
), pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
           sum(a.entry * b.entry) / max(a.norm * b.norm) AS similarity
    FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    WHERE a.norm > 0 AND b.norm > 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT item_id,
       row_number() OVER (
           PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id
       )::INT AS rank,
       neighbor_id, n_common, similarity
FROM pairs
QUALIFY rank <= 10
