SELECT (SELECT COUNT(*) FROM txn_messages) AS sent,
       (SELECT COUNT(*) FROM accepted) AS bronze_rows,
       (SELECT COUNT(*) FROM silver) AS silver_rows,
       (SELECT COUNT(DISTINCT json_extract_string(txt, '$.transaction_id')) FROM accepted) AS distinct_bronze_ids,
       (SELECT COUNT(DISTINCT transaction_id) FROM silver) AS distinct_silver_ids,
       (SELECT COUNT(*) FROM txn_messages) / 130.0 AS throughput,
       100.0 * (SELECT COUNT(*) FROM silver) / (SELECT COUNT(*) FROM txn_messages) AS success_rate
