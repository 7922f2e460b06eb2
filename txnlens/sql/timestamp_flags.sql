SELECT topic_partition, msg_offset, ts_code AS code FROM flagged WHERE ts_code IS NOT NULL
