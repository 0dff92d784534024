-- The distinct payer names.
SELECT DISTINCT payer FROM payments
