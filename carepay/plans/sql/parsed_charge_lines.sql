-- Data lines of landed charge files in the batch shape, with a rejection reason.
SELECT file_name, line_no, v AS value,
       CASE WHEN NOT ok THEN 'quotes' WHEN len(f) <> 12 THEN 'field_count'
            WHEN uq[2] IS NULL THEN 'provider_id' END AS reason,
       uq[2] || '_' || coalesce(uq[8], '') || '_' || coalesce(uq[1], '') AS _id,
       uq[1] AS drg_definition, uq[2] AS provider_id, uq[3] AS provider_name, uq[4] AS provider_address,
       uq[5] AS provider_city, uq[6] AS provider_state, uq[7] AS provider_zip, uq[8] AS hospital_description,
       money[9] AS total_discharges, money[10] AS avg_covered_charges,
       money[11] AS avg_total_payments, money[12] AS avg_medicare_payments
FROM (
  SELECT *,
         list_transform(f, lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 2) ELSE x END, '')) AS uq,
         list_transform(f, lambda x:
           CASE WHEN regexp_full_match(regexp_replace(translate(CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 2) ELSE x END, '$,', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                       '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(translate(CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 2) ELSE x END, '$,', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
                ELSE 0.0 END) AS money
  FROM (
    SELECT *, CASE WHEN ok THEN regexp_extract_all(v || ',', '("[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?),', 1) END AS f
    FROM (
      SELECT *, regexp_full_match(v, '(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?)(?:,(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?))*') AS ok
      FROM (
        SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS v
        FROM charge_files
        WHERE line_no <> 1
      )
      WHERE v <> ''
    )
  )
)
