SELECT source_partition, source_offset, transaction_id, user_id, amount, z_score FROM outliers
ORDER BY amount DESC, transaction_id ASC NULLS LAST, source_partition, source_offset LIMIT 5
