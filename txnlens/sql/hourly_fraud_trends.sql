SELECT date_trunc('hour', "timestamp") AS hour_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS hour_end,
       COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       ROUND(100.0 * COUNT(*) FILTER (WHERE is_fraud) / COUNT(*), 2)::DECIMAL(5, 2) AS fraud_rate,
       SUM(amount)::DECIMAL(15, 2) AS total_amount
FROM silver
WHERE "timestamp" >= TIMESTAMP '2024-01-29 23:59:59'
GROUP BY 1, 2
