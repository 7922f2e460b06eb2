SELECT s.source_partition, s.source_offset, s.transaction_id, s.amount, s.location, s."timestamp", s.is_fraud,
       s.risk_score, s.location_risk_level, s.hour_of_day, s.day_of_week,
       d.fraud_rate AS daily_fraud_rate, l.risk_level AS location_risk_trend
FROM silver s
LEFT JOIN daily_merged d ON d.summary_date = CAST(s."timestamp" AS DATE)
LEFT JOIN location_merged l ON l.location = s.location
