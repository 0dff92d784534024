-- Manufacturer ids with several name spellings and names shared by ids.
SELECT payer_id, payer, messages,
       count(*) OVER (PARTITION BY payer_id) AS names_for_id,
       count(*) OVER (PARTITION BY payer) AS ids_for_name
FROM (SELECT payer_id, payer, count(*) AS messages FROM parsed_payment_messages WHERE reason IS NULL AND payer_id IS NOT NULL AND payer IS NOT NULL GROUP BY payer_id, payer)
QUALIFY names_for_id > 1 OR ids_for_name > 1
