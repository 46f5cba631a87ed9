WITH lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
           item_id, score
    FROM ({{all_scores}}) ANTI JOIN item_ratings USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM ({{requested_user_ids}}))
    QUALIFY rank <= 10
), items AS (
    SELECT item_id, features::DOUBLE[] AS vector
    FROM item_factors
    WHERE list_dot_product(vector, vector) > 0
), reasons AS (
    SELECT lists.user_id, lists.item_id, liked.item_id AS liked_item_id,
           list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM lists
    JOIN ({{current_ratings}}) liked ON liked.user_id = lists.user_id AND liked.rating >= 8
    JOIN items a ON a.item_id = lists.item_id
    JOIN items b ON b.item_id = liked.item_id
    QUALIFY row_number() OVER (
        PARTITION BY lists.user_id, lists.item_id ORDER BY round(similarity, 9) DESC, liked_item_id
    ) = 1
)
SELECT lists.*, liked_item_id, similarity FROM lists LEFT JOIN reasons USING (user_id, item_id)
