SELECT source_partition AS topic_partition, source_offset AS msg_offset, risk_score FROM silver
