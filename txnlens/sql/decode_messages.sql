SELECT topic_partition, msg_offset, msg_key, txt AS payload, received_at FROM accepted
