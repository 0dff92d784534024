-- Row counts of the large-payment and literal-month lookups.
SELECT count(*) FILTER (WHERE amount >= 10000) AS large_payments,
       count(*) FILTER (WHERE contains(_id, '_02/')) AS month_literal
FROM payments
