-- One row of default measures: non-null counts of text columns, sums of measures, record count.
SELECT count(_id) AS cnt__id, count(drg_code) AS cnt_drg_code, count(drg_definition) AS cnt_drg_definition, count(provider_id) AS cnt_provider_id, count(provider_name) AS cnt_provider_name, count(provider_address) AS cnt_provider_address, count(provider_city) AS cnt_provider_city, count(provider_state) AS cnt_provider_state, count(provider_zip) AS cnt_provider_zip, count(provider_region) AS cnt_provider_region, CAST(sum(CAST(total_discharges AS DECIMAL(38,6))) AS DOUBLE) AS sum_total_discharges, CAST(sum(CAST(avg_covered_charges AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_covered_charges, CAST(sum(CAST(avg_total_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_total_payments, CAST(sum(CAST(avg_medicare_payments AS DECIMAL(38,6))) AS DOUBLE) AS sum_avg_medicare_payments, count(*) AS number_of_records
FROM charges
