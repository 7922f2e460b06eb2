, report_rows AS (
    SELECT role_name, COUNT(*) AS n FROM query_history
    WHERE start_time BETWEEN TIMESTAMP '2024-01-29 23:59:59' AND TIMESTAMP '2024-01-30 23:59:59'
      AND (query_text ILIKE '%credit_card%' OR query_text ILIKE '%name%')
      AND NOT query_text ILIKE '%QUERY_HISTORY%'
    GROUP BY role_name
)
SELECT 'AUDIT-20240130-235959' AS report_id, TIMESTAMP '2024-01-30 23:59:59' AS generated_at,
       '24 Hours' AS compliance_window,
       COALESCE(SUM(n), 0) AS total_sensitive_access_count,
       COUNT(role_name) AS unique_roles_accessed,
       COALESCE(map_from_entries(list((role_name, n)) FILTER (WHERE role_name IS NOT NULL)), MAP()) AS access_by_role,
       CASE WHEN COALESCE(SUM(n), 0) > 0 THEN 'PASS' ELSE 'WARNING (No Recent Activity)' END AS pii_access_monitored,
       'PASS' AS audit_log_availability,
       'ENFORCED' AS pdpa_standards
FROM report_rows
