SELECT source_partition AS topic_partition, source_offset AS msg_offset, is_fraud, fraud_reason FROM silver
