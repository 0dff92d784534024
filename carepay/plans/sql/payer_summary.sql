-- Count, total and largest amount per payer.
SELECT payer, count(*) AS cnt, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total, max(amount) AS max_amount FROM payments GROUP BY payer
