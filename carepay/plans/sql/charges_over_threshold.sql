-- Charge rows whose average total payment is strictly above the threshold.
SELECT * FROM charges WHERE avg_total_payments > 2000
