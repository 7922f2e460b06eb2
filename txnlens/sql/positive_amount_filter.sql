SELECT topic_partition, msg_offset, amount FROM kept
