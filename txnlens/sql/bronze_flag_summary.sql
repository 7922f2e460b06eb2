SELECT amount_code AS amount_issue, ts_code AS timestamp_issue, COUNT(*) AS record_count FROM bronze GROUP BY 1, 2
