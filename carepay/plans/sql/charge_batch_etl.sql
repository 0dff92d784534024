-- The batch-shape keyed charges table: one row per provider, region and DRG text, from the latest file and line.
SELECT * FROM charges_batch
