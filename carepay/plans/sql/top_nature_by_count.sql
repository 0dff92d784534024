-- The k natures of payment with the most payments.
SELECT nature_of_payment, count, CAST(row_number() OVER (ORDER BY count DESC, nature_of_payment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT nature_of_payment, count(*) AS count FROM payments GROUP BY nature_of_payment)
QUALIFY rank <= 5
