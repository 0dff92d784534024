-- The k specialties (null dropped) by rounded total.
SELECT physician_specialty, total, CAST(row_number() OVER (ORDER BY total DESC, physician_specialty ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT physician_specialty, CAST(sum(CAST(round_even(amount, 0) AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments WHERE physician_specialty IS NOT NULL GROUP BY physician_specialty)
QUALIFY rank <= 5
