-- Charge messages as the legacy parser cut them. A comma separates fields when
-- an even number of quotes follows it; trailing empty fields are dropped.
SELECT topic, "partition", "offset", published_at, value,
       CASE WHEN len(f) < 12 THEN 'field_count' WHEN len(drg) < 2 THEN 'drg' END AS reason,
       f[2] || '_' || regexp_replace(drg[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _id,
       regexp_replace(drg[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS drg_code,
       regexp_replace(drg[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS drg_definition,
       f[2] AS provider_id, replace(f[3], '"', '') AS provider_name, f[4] AS provider_address,
       f[5] AS provider_city, f[6] AS provider_state, f[7] AS provider_zip, f[8] AS provider_region,
       num[9] AS total_discharges, num[10] AS avg_covered_charges,
       num[11] AS avg_total_payments, num[12] AS avg_medicare_payments
FROM (
  SELECT *,
         string_split(regexp_replace(f[1], '-+$', ''), '-') AS drg,
         list_transform(f, lambda x:
           CASE WHEN regexp_full_match(regexp_replace(replace(x, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                       '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?')
                THEN CAST(regexp_replace(regexp_replace(replace(x, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)
                ELSE 0.0 END) AS num
  FROM (
    SELECT *,
           string_split(array_to_string(list_transform(range(1, len(pcs) + 1), lambda i:
             pcs[i] || CASE WHEN i < len(pcs) THEN
               CASE WHEN (total_q - list_sum(list_transform(pcs[1:i], lambda p: length(p) - length(replace(p, '"', ''))))) % 2 = 0
                    THEN chr(1) ELSE ',' END
             ELSE '' END), ''), chr(1)) AS f
    FROM (
      SELECT *, string_split(v, ',') AS pcs, length(v) - length(replace(v, '"', '')) AS total_q
      FROM (
        SELECT topic, "partition", "offset", published_at, value,
               regexp_replace(coalesce(value, ''), ',+$', '') AS v
        FROM charge_feed
      )
    )
  )
)
