-- One cell of the report, selected by exact state, hospital id, name and DRG text.
SELECT provider_state, provider_id, provider_name, drg_definition,
       CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_covered_charges,
       CAST(sum(CAST(avg_medicare_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_medicare_payments,
       CAST(sum(CAST(avg_total_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_total_payments,
       CAST(sum(CAST(total_discharges AS DECIMAL(38,6))) AS DOUBLE) AS sum_total_discharges
FROM charges
WHERE provider_state = 'FL' AND provider_id = '100003' AND provider_name = 'DORGAL HEART INSTITUTE, INC'
  AND drg_definition = 'NON-ACUTE ENDOCRINE SEPSIS AGE >17'
GROUP BY ALL
