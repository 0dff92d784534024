-- How each charge key's measures moved between successive accepted messages.
SELECT _id, published_at, prev_published_at AS previous_published_at,
       CASE WHEN total_discharges <> 0 AND prev_total_discharges <> 0 THEN total_discharges - prev_total_discharges END AS total_discharges_change,
       CASE WHEN avg_covered_charges <> 0 AND prev_avg_covered_charges <> 0 THEN avg_covered_charges - prev_avg_covered_charges END AS avg_covered_charges_change,
       CASE WHEN avg_total_payments <> 0 AND prev_avg_total_payments <> 0 THEN avg_total_payments - prev_avg_total_payments END AS avg_total_payments_change,
       CASE WHEN avg_medicare_payments <> 0 AND prev_avg_medicare_payments <> 0 THEN avg_medicare_payments - prev_avg_medicare_payments END AS avg_medicare_payments_change
FROM (
  SELECT _id, published_at, total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payments,
         lag(published_at) OVER w AS prev_published_at,
         lag(total_discharges) OVER w AS prev_total_discharges,
         lag(avg_covered_charges) OVER w AS prev_avg_covered_charges,
         lag(avg_total_payments) OVER w AS prev_avg_total_payments,
         lag(avg_medicare_payments) OVER w AS prev_avg_medicare_payments
  FROM parsed_charge_messages
  WHERE reason IS NULL
  WINDOW w AS (PARTITION BY _id ORDER BY published_at, topic, "partition", "offset")
)
WHERE prev_published_at IS NOT NULL
  AND ((total_discharges <> 0 AND prev_total_discharges <> 0 AND total_discharges <> prev_total_discharges)
       OR (avg_covered_charges <> 0 AND prev_avg_covered_charges <> 0 AND avg_covered_charges <> prev_avg_covered_charges)
       OR (avg_total_payments <> 0 AND prev_avg_total_payments <> 0 AND avg_total_payments <> prev_avg_total_payments)
       OR (avg_medicare_payments <> 0 AND prev_avg_medicare_payments <> 0 AND avg_medicare_payments <> prev_avg_medicare_payments))
