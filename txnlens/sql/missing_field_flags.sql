SELECT topic_partition, msg_offset, field, 'MISSING' AS code FROM (
    SELECT topic_partition, msg_offset, 'transaction_id' AS field FROM members WHERE tid_kind IS NULL OR tid_kind = 'NULL'
    UNION ALL
    SELECT topic_partition, msg_offset, 'user_id' FROM members WHERE uid_kind IS NULL OR uid_kind = 'NULL'
    UNION ALL
    SELECT topic_partition, msg_offset, 'amount' FROM members WHERE amount_kind IS NULL OR amount_kind = 'NULL'
    UNION ALL
    SELECT topic_partition, msg_offset, 'timestamp' FROM members WHERE ts_kind IS NULL OR ts_kind = 'NULL'
)
