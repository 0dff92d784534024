-- Charge and payment messages published earlier than a message at a lower offset of the same topic partition, and by how much.
SELECT topic, "partition", "offset", published_at, latest_before,
       CAST((epoch_us(latest_before) - epoch_us(published_at)) / 1000000.0 AS DOUBLE) AS lateness_seconds
FROM (
  SELECT topic, "partition", "offset", published_at,
         max(published_at) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (SELECT topic, "partition", "offset", published_at FROM charge_feed
        UNION ALL SELECT topic, "partition", "offset", published_at FROM payment_feed)
)
WHERE published_at < latest_before
