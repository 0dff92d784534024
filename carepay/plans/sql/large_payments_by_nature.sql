-- Payments above the threshold per nature, all natures, ranked by count.
SELECT nature_of_payment, count, CAST(row_number() OVER (ORDER BY count DESC, nature_of_payment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT nature_of_payment, count(*) AS count FROM payments WHERE amount > 1000 GROUP BY nature_of_payment)
