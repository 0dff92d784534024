-- Document-style lookup of payments dated in the month, matched precisely.
SELECT _id, nature_of_payment, amount FROM payments WHERE contains(_id, '_02/')
