SELECT 'amount' AS feature_a, 'risk_score' AS feature_b, corr(CAST(amount AS DOUBLE), CAST(risk_score AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'amount' AS feature_a, 'hour_of_day' AS feature_b, corr(CAST(amount AS DOUBLE), CAST(hour_of_day AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'amount' AS feature_a, 'day_of_week' AS feature_b, corr(CAST(amount AS DOUBLE), CAST(day_of_week AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'amount' AS feature_a, 'is_fraud' AS feature_b, corr(CAST(amount AS DOUBLE), CAST(is_fraud AS INTEGER)::DOUBLE) AS correlation FROM silver
UNION ALL
SELECT 'risk_score' AS feature_a, 'hour_of_day' AS feature_b, corr(CAST(risk_score AS DOUBLE), CAST(hour_of_day AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'risk_score' AS feature_a, 'day_of_week' AS feature_b, corr(CAST(risk_score AS DOUBLE), CAST(day_of_week AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'risk_score' AS feature_a, 'is_fraud' AS feature_b, corr(CAST(risk_score AS DOUBLE), CAST(is_fraud AS INTEGER)::DOUBLE) AS correlation FROM silver
UNION ALL
SELECT 'hour_of_day' AS feature_a, 'day_of_week' AS feature_b, corr(CAST(hour_of_day AS DOUBLE), CAST(day_of_week AS DOUBLE)) AS correlation FROM silver
UNION ALL
SELECT 'hour_of_day' AS feature_a, 'is_fraud' AS feature_b, corr(CAST(hour_of_day AS DOUBLE), CAST(is_fraud AS INTEGER)::DOUBLE) AS correlation FROM silver
UNION ALL
SELECT 'day_of_week' AS feature_a, 'is_fraud' AS feature_b, corr(CAST(day_of_week AS DOUBLE), CAST(is_fraud AS INTEGER)::DOUBLE) AS correlation FROM silver
