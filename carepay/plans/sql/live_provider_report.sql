-- The hospital-by-diagnosis report that the live refresh ends with.
WITH cells AS (
  SELECT provider_state, provider_id, provider_name, drg_definition,
         CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_covered_charges,
         CAST(sum(CAST(avg_medicare_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_medicare_payments,
         CAST(sum(CAST(avg_total_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_total_payments,
         CAST(sum(CAST(total_discharges AS DECIMAL(38,6))) AS DOUBLE) AS sum_total_discharges
  FROM charges GROUP BY ALL
), pt AS (
  SELECT provider_id, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS provider_total FROM charges GROUP BY provider_id
), dt AS (
  SELECT drg_definition, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS drg_total FROM charges GROUP BY drg_definition
)
SELECT c.*, pt.provider_total, dt.drg_total,
       row_number() OVER (ORDER BY c.provider_state ASC NULLS LAST, pt.provider_total DESC NULLS LAST,
                          c.provider_id ASC NULLS LAST, c.provider_name ASC NULLS LAST,
                          dt.drg_total DESC NULLS LAST, c.drg_definition ASC NULLS LAST) AS report_order
FROM cells c
LEFT JOIN pt ON c.provider_id IS NOT DISTINCT FROM pt.provider_id
LEFT JOIN dt ON c.drg_definition IS NOT DISTINCT FROM dt.drg_definition
