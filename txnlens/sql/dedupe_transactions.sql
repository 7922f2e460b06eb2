SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY bronze_ingestion_time, source_partition, source_offset) AS rn
    FROM silver WHERE transaction_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM silver WHERE transaction_id IS NULL
