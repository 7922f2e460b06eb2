SELECT topic_partition, msg_offset,
       COALESCE(epoch_us(received_at) - epoch_us(event_time), 0) / 1000.0 AS latency_ms
FROM parsed
