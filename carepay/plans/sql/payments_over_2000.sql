-- Payments strictly above the threshold (2000 by default).
SELECT * FROM payments WHERE amount > 2000
