, lat AS (
    SELECT (epoch_us(received_at) - epoch_us(event_time)) / 1000.0 AS latency_ms FROM parsed
)
SELECT (SELECT COUNT(*) FROM txn_messages) AS consumed,
       (SELECT COUNT(*) FROM txn_messages) - (SELECT COUNT(*) FROM accepted) AS errors,
       COALESCE((SELECT AVG(latency_ms) FROM lat WHERE latency_ms > 0), 0.0) AS avg_latency_ms
