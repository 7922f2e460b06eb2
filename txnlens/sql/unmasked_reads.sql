, layers AS (
    SELECT *, 'raw' AS layer FROM query_history WHERE query_text ILIKE '%bronze_raw_transactions%'
    UNION ALL
    SELECT *, 'enriched' FROM query_history
    WHERE query_text ILIKE '%silver_enriched_transactions%' AND role_name IN ('DATA_AUDITOR', 'ACCOUNTADMIN')
      AND (query_text ILIKE '%credit_card%' OR query_text ILIKE '%name%' OR query_text ILIKE '%ip_address%'
           OR query_text ILIKE '%select *%')
)
SELECT user_name, role_name, layer, COUNT(*) AS queries, CAST(coalesce(SUM(rows_produced), 0) AS BIGINT) AS rows_read,
       MIN(start_time) AS first_read, MAX(start_time) AS last_read
FROM layers WHERE execution_status = 'SUCCESS'
GROUP BY ALL
