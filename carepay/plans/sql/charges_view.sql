-- The rows the inpatient_charges view returns: the keyed charges table.
SELECT * FROM charges
