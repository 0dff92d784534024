-- The payments the exported documents read back to: the keyed payments table.
SELECT * FROM payments
