SELECT CASE WHEN is_fraud THEN 'Fraud' ELSE 'Normal' END AS label, COUNT(*) AS outlier_count FROM outliers GROUP BY 1
