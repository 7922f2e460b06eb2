, vals AS (
    SELECT TRY_CAST(trim(amount_text) AS DOUBLE) AS v FROM members
    WHERE amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(trim(amount_text) AS DOUBLE) IS NOT NULL
)
SELECT quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99,
       AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, MIN(v) AS min, MAX(v) AS max
FROM vals
