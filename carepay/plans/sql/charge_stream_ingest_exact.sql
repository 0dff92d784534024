-- The keyed charges table with the legacy parser's values.
SELECT * FROM charges_legacy
