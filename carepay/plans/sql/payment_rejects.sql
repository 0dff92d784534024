-- Quarantined payment messages with the reason of each.
SELECT topic, "partition", "offset", value, reason FROM parsed_payment_messages WHERE reason IS NOT NULL
