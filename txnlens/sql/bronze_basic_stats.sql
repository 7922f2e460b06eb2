SELECT COUNT(*) AS total_records, COUNT(DISTINCT json_extract_string(txt, '$.transaction_id')) AS unique_transactions,
       COUNT(DISTINCT json_extract_string(txt, '$.user_id')) AS unique_users,
       MIN(received_at) AS first_ingestion, MAX(received_at) AS last_ingestion
FROM accepted
