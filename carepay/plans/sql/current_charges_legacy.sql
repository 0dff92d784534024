-- The keyed charges table as the legacy parser would have filled it.
SELECT _id, drg_code, drg_definition, provider_id, provider_name, provider_address, provider_city,
       provider_state, provider_zip, provider_region,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payments
FROM parsed_charge_messages_legacy
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY published_at DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
