-- Table-wide covered-charge total and row count of every hospital and DRG description.
SELECT 'provider_id' AS dimension, provider_id AS member, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS total, count(*) AS row_count
FROM charges GROUP BY provider_id
UNION ALL
SELECT 'drg_definition', drg_definition, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE), count(*)
FROM charges GROUP BY drg_definition
