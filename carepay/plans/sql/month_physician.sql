-- Key, physician id and amount of payments matching the wildcard month pattern.
SELECT _id, physician_id, amount FROM payments WHERE _id LIKE '%_02/%'
