-- Document-style lookup of payments of at least the threshold (10000 by default).
SELECT _id, nature_of_payment, amount FROM payments WHERE amount >= 10000
