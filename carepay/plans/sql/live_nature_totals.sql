-- The top natures by total that the live refresh ends with.
SELECT nature_of_payment, total, CAST(row_number() OVER (ORDER BY total DESC, nature_of_payment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT nature_of_payment, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments  GROUP BY nature_of_payment)
QUALIFY rank <= 5
