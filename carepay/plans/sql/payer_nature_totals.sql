-- Count and total per payer and nature of payment.
SELECT payer, nature_of_payment, count(*) AS cnt, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total FROM payments GROUP BY payer, nature_of_payment
