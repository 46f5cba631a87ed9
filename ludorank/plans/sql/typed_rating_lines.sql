WITH checked AS (
    SELECT line,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS item_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS rating,
           coalesce(
               regexp_full_match(
                   line, '([+-]?[0-9]+,){2} *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
               ) AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating),
               false
           ) AS valid
    FROM rating_lines
    WHERE line IS NOT NULL
)
SELECT line, valid,
       CASE WHEN valid THEN user_id END AS user_id,
       CASE WHEN valid THEN item_id END AS item_id,
       CASE WHEN valid THEN rating END AS rating
FROM checked
