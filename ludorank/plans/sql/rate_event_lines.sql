-- DuckDB writes ratings in the same way as the export as long as they need no exponent.
SELECT '{"event":"rate","entityType":"user","entityId":"' || user_id
       || '","targetEntityType":"item","targetEntityId":"' || item_id
       || '","properties":{"rating":' || rating || '}}' AS line
FROM ({{complete_ratings}})
