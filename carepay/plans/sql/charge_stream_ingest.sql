-- The keyed charges table: one current row per hospital and DRG code.
SELECT * FROM charges
