-- For each payer, the k physicians it paid the most.
SELECT payer, physician_id, total,
       CAST(row_number() OVER (PARTITION BY payer ORDER BY total DESC, physician_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT payer, physician_id, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments GROUP BY payer, physician_id)
QUALIFY rank <= 3
