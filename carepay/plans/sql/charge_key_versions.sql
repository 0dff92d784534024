-- Per charge key: accepted messages, distinct versions, first and last publication.
SELECT _id, count(*) AS messages,
       count(DISTINCT (drg_code, drg_definition, provider_id, provider_name, provider_address, provider_city,
                       provider_state, provider_zip, provider_region, total_discharges, avg_covered_charges,
                       avg_total_payments, avg_medicare_payments)) AS versions,
       min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM parsed_charge_messages WHERE reason IS NULL GROUP BY _id
