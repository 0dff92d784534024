-- The k DRG codes with the most current rows (hospitals billing them).
SELECT drg_code, count, CAST(row_number() OVER (ORDER BY count DESC, drg_code ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT drg_code, count(*) AS count FROM charges GROUP BY drg_code)
QUALIFY rank <= 5
