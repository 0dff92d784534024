-- Quarantined charge messages counted per topic and reason.
SELECT topic, reason, count(*) AS messages
FROM parsed_charge_messages WHERE reason IS NOT NULL GROUP BY topic, reason
