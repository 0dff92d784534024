-- Every charge message with its rejection reason (null when accepted) and parsed columns.
SELECT topic, "partition", "offset", published_at, value,
       CASE WHEN NOT ok THEN 'quotes'
            WHEN len(f) <> 12 THEN 'field_count'
            WHEN instr(f0, '-') = 0 OR drg_code = '' OR drg_definition = '' THEN 'drg'
            WHEN provider_id IS NULL THEN 'provider_id'
       END AS reason,
       provider_id || '_' || drg_code AS _id,
       drg_code, drg_definition, provider_id, provider_name, provider_address, provider_city,
       provider_state, provider_zip, provider_region,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payments
FROM (
  SELECT *,
         regexp_replace(split_part(f0, '-', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS drg_code,
         CASE WHEN instr(f0, '-') > 0
              THEN regexp_replace(substr(f0, instr(f0, '-') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              ELSE '' END AS drg_definition,
         nullif(uq[2], '') AS provider_id, nullif(uq[3], '') AS provider_name,
         nullif(uq[4], '') AS provider_address, nullif(uq[5], '') AS provider_city,
         nullif(uq[6], '') AS provider_state, nullif(uq[7], '') AS provider_zip,
         nullif(uq[8], '') AS provider_region,
         money[9] AS total_discharges, money[10] AS avg_covered_charges,
         money[11] AS avg_total_payments, money[12] AS avg_medicare_payments
  FROM (
    SELECT *, uq[1] AS f0,
           list_transform(uq, lambda x:
             CASE WHEN regexp_full_match(regexp_replace(translate(x, '$,', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                         '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
                  THEN CAST(regexp_replace(translate(x, '$,', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
                  ELSE 0.0 END) AS money
    FROM (
      SELECT *, list_transform(f, lambda x:
               CASE WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 2) ELSE x END) AS uq
      FROM (
        SELECT *, CASE WHEN ok THEN regexp_extract_all(v || ',', '("[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?),', 1) END AS f
        FROM (
          SELECT topic, "partition", "offset", published_at, value, coalesce(value, '') AS v,
                 regexp_full_match(coalesce(value, ''),
                   '(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?)(?:,(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?))*') AS ok
          FROM charge_feed
        )
      )
    )
  )
)
