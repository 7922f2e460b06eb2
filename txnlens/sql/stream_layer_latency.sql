, waited AS (
    SELECT received_at, MIN(epoch_us(processed_at) // 1000 - epoch_us(received_at) // 1000) AS latency_ms
    FROM txn_messages m LEFT JOIN enrich_log e
      ON m.topic_partition = e.topic_partition AND m.msg_offset = e.msg_offset
     AND e.processed_at BETWEEN m.received_at AND m.received_at + INTERVAL 10 MINUTE
    GROUP BY m.topic_partition, m.msg_offset, m.received_at
)
SELECT date_trunc('hour', received_at) AS hour_start, COUNT(*) AS messages, COUNT(latency_ms) AS processed,
       COUNT(*) - COUNT(latency_ms) AS overdue, AVG(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.95) < 2000 AS sla_met
FROM waited
GROUP BY 1
