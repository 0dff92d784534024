-- The k specialties by total amount, the missing specialty a group of its own.
SELECT physician_specialty, total, CAST(row_number() OVER (ORDER BY total DESC, physician_specialty ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT physician_specialty, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments  GROUP BY physician_specialty)
QUALIFY rank <= 10
