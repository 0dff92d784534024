-- The keyed payments table the streaming load ends with.
SELECT * FROM payments
