-- Messages and the latest publication time per topic, over both feeds.
SELECT topic, count(*) AS messages, max(published_at) AS last_published_at
FROM (SELECT topic, published_at FROM charge_feed UNION ALL SELECT topic, published_at FROM payment_feed)
GROUP BY topic
