-- Every payment message with its rejection reason (null when accepted) and the seven kept fields.
SELECT topic, "partition", "offset", published_at, value,
       CASE WHEN NOT ok THEN 'quotes'
            WHEN len(f) <> 49 THEN 'field_count'
            WHEN c[1] IS NOT DISTINCT FROM 'Change_Type' THEN 'header'
            WHEN coalesce(c[6], '') = '' THEN 'physician_id'
            WHEN coalesce(c[46], '') = '' THEN 'record_id'
       END AS reason,
       c[6] || '_' || coalesce(c[32], '') || '_' || c[46] AS _id,
       c[6] AS physician_id, c[32] AS date_payment, c[28] AS payer,
       CASE WHEN regexp_full_match(regexp_replace(replace(c[31], ',', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                   '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(replace(c[31], ',', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)
            ELSE 0.0 END AS amount,
       c[20] AS physician_specialty, c[35] AS nature_of_payment, c[27] AS payer_id
FROM (
  SELECT *, list_transform(f, lambda x:
           CASE WHEN x = '' THEN NULL
                WHEN starts_with(x, '"') THEN replace(regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 1), '""', '"') || regexp_extract(x, '(?s)^"([^"]*(?:""[^"]*)*)"(.*)$', 2)
                ELSE x END) AS c
  FROM (
    SELECT *, CASE WHEN ok THEN regexp_extract_all(v || ',', '("[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?),', 1) END AS f
    FROM (
      SELECT topic, "partition", "offset", published_at, value, coalesce(value, '') AS v,
             regexp_full_match(coalesce(value, ''),
               '(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?)(?:,(?:"[^"]*(?:""[^"]*)*"(?:[^,"][^,]*)?|(?:[^,"][^,]*)?))*') AS ok
      FROM payment_feed
    )
  )
)
