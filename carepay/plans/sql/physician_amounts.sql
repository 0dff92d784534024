-- Key, physician id and amount of every payment.
SELECT _id, physician_id, amount FROM payments
