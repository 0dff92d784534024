-- The batch-shape keyed table: per _id, the line of the latest file, then the latest line.
SELECT _id, drg_definition, provider_id, provider_name, provider_address, provider_city, provider_state,
       provider_zip, hospital_description,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payments
FROM parsed_charge_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_name DESC, line_no DESC) = 1
