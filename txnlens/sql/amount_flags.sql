SELECT topic_partition, msg_offset, amount_code AS code FROM flagged WHERE amount_code = 'INVALID_VALUE_NON_POSITIVE'
