-- Per DRG description: hospitals billing it and total discharges.
SELECT drg_definition, count(DISTINCT provider_id) AS hospitals, CAST(sum(CAST(total_discharges AS DECIMAL(38,6))) AS DOUBLE) AS discharges
FROM charges GROUP BY drg_definition
