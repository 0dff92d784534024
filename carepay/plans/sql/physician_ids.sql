-- Key and physician id of every payment.
SELECT _id, physician_id FROM payments
