SELECT transaction_id, user_id, amount, ROUND(CAST(z_score AS DECIMAL(38, 18)), 4)::DECIMAL(10, 4) AS z_score,
       TIMESTAMP '2024-01-30 23:59:59' AS detection_timestamp, false AS is_reviewed, CAST(NULL AS VARCHAR) AS notes
FROM outliers
