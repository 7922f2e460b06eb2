SELECT source_partition, source_offset, transaction_id, user_id, amount, (x - mean) / sd AS z_score
FROM (
    SELECT *, AVG(x) OVER history AS mean, STDDEV_SAMP(x) OVER history AS sd,
           MIN(x) OVER history < MAX(x) OVER history AS varied
    FROM (SELECT *, ln(1 + CAST(amount AS DOUBLE)) AS x FROM silver WHERE user_id IS NOT NULL)
    WINDOW history AS (PARTITION BY user_id ORDER BY bronze_ingestion_time, source_partition, source_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
WHERE varied AND abs((x - mean) / sd) > 3
