-- The keyed payments table: per _id, the accepted message with the greatest
-- (published_at, partition, offset).
SELECT _id, physician_id, date_payment, payer, amount, physician_specialty, nature_of_payment
FROM parsed_payment_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY published_at DESC, "partition" DESC, "offset" DESC, topic DESC) = 1
