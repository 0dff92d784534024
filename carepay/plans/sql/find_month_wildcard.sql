-- Document-style lookup by the wildcard month pattern: key and amount.
SELECT _id, amount FROM payments WHERE _id LIKE '%_02/%'
