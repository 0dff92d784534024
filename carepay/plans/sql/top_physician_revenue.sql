-- The k physicians who received the most money.
SELECT physician_id, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, physician_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT physician_id, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS revenue FROM payments  GROUP BY physician_id)
QUALIFY rank <= 5
