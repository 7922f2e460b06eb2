SELECT source_partition AS topic_partition, source_offset AS msg_offset, location, location_risk_level FROM silver
