-- The rows of the payer-clustered copy: the keyed payments table.
SELECT * FROM payments
