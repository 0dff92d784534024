-- Per state: hospitals, rows, discharges and covered charges.
SELECT provider_state, count(DISTINCT provider_id) AS hospitals, count(*) AS rows,
       CAST(sum(CAST(total_discharges AS DECIMAL(38,6))) AS DOUBLE) AS discharges, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS covered
FROM charges GROUP BY provider_state
