SELECT CAST("timestamp" AS DATE) AS event_date,
       coalesce(CAST("timestamp" AS DATE) BETWEEN DATE '2024-01-24' AND DATE '2024-01-30', false) AS replaced,
       COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_before,
       COUNT(*) FILTER (WHERE CASE WHEN replaced THEN amount > 50000000 ELSE is_fraud END) AS fraud_after,
       COUNT(*) FILTER (WHERE replaced AND (is_fraud <> (amount > 50000000) OR risk_score <>
           CASE WHEN amount > 50000000 THEN 95 WHEN amount > 10000000 THEN 70 WHEN amount > 5000000 THEN 40 ELSE 10 END)) AS changed
FROM silver
GROUP BY 1, 2
