, features AS (
    SELECT row_number() OVER () AS id, CAST(amount AS DOUBLE) AS amount, CAST(risk_score AS DOUBLE) AS risk_score,
           CAST(hour_of_day AS DOUBLE) AS hour_of_day, CAST(day_of_week AS DOUBLE) AS day_of_week,
           CAST(CAST(is_fraud AS INTEGER) AS DOUBLE) AS is_fraud
    FROM silver
),
long AS (
    UNPIVOT features ON amount, risk_score, hour_of_day, day_of_week, is_fraud INTO NAME feature VALUE value
),
places AS (SELECT unnest(['amount', 'risk_score', 'hour_of_day', 'day_of_week', 'is_fraud']) AS feature, unnest([1, 2, 3, 4, 5]) AS place),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b FROM places a JOIN places b ON a.place < b.place
),
ranked AS (
    SELECT feature_a, feature_b,
           rank() OVER (PARTITION BY feature_a, feature_b ORDER BY x.value)
               + (COUNT(*) OVER (PARTITION BY feature_a, feature_b, x.value) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY feature_a, feature_b ORDER BY y.value)
               + (COUNT(*) OVER (PARTITION BY feature_a, feature_b, y.value) - 1) / 2 AS ry
    FROM pairs JOIN long x ON x.feature = feature_a JOIN long y ON y.feature = feature_b AND y.id = x.id
)
SELECT p.feature_a, p.feature_b, CASE WHEN MIN(rx) < MAX(rx) AND MIN(ry) < MAX(ry) THEN corr(rx, ry) END AS correlation
FROM pairs p LEFT JOIN ranked r ON r.feature_a = p.feature_a AND r.feature_b = p.feature_b
GROUP BY 1, 2
