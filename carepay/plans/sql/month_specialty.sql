-- Key, specialty and amount of payments matching the wildcard month pattern.
SELECT _id, physician_specialty, amount FROM payments WHERE _id LIKE '%_02/%'
