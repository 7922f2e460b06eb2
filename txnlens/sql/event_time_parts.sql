SELECT source_partition AS topic_partition, source_offset AS msg_offset, hour_of_day, day_of_week FROM silver
