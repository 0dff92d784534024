-- The n payments with the smallest keys, all fields.
SELECT * FROM payments ORDER BY _id LIMIT 5
