-- Payments strictly above the threshold (1000 by default).
SELECT * FROM payments WHERE amount > 1000
