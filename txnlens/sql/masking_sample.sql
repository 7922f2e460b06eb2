SELECT source_partition, source_offset, transaction_id, name, credit_card, ip_address, location FROM masked
ORDER BY transaction_id ASC NULLS LAST, source_partition, source_offset LIMIT 10
