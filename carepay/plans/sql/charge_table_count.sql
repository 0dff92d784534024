-- Row counts of the streaming-shape and the batch-shape keyed charges tables.
SELECT 'charges' AS "table", count(*) AS rows FROM charges
UNION ALL
SELECT 'charges_batch', count(*) FROM charges_batch
