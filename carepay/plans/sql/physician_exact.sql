-- Payments to exactly this physician id.
SELECT * FROM payments WHERE physician_id = '48213'
