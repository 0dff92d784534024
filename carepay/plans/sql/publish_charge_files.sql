-- The published messages: every data line of the landed files, carriage return removed.
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS value
FROM charge_files
WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
