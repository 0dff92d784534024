-- The keyed payments table: one current row per payment record.
SELECT * FROM payments
