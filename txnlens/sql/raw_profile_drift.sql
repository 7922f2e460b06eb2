, profiled AS (
    SELECT CAST(received_at AS DATE) AS day, u.field, u.value
    FROM members, (SELECT unnest(['location', 'merchant', 'category', 'amount']) AS field) f,
    LATERAL (SELECT f.field, CASE
        WHEN f.field <> 'amount' THEN CASE WHEN json_type(txt, '$.' || f.field) = 'VARCHAR'
            THEN 'text ' || json_extract_string(txt, '$.' || f.field) ELSE 'other' END
        WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN CAST(TRY_CAST(trim(amount_text) AS DOUBLE) AS VARCHAR)
        END AS value) u
),
grid AS (
    SELECT d.day AS profile_date, f.field FROM (SELECT DISTINCT day FROM profiled) d,
        (SELECT DISTINCT field FROM profiled) f
),
sides AS (
    SELECT g.profile_date, g.field, p.value, COUNT(*) FILTER (WHERE p.day = g.profile_date) AS a,
           COUNT(*) FILTER (WHERE p.day < g.profile_date) AS b
    FROM grid g JOIN profiled p ON p.field = g.field AND p.day BETWEEN g.profile_date - 7 AND g.profile_date
    WHERE p.value IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT profile_date, field, nullif(SUM(a), 0) AS all_a, nullif(SUM(b), 0) AS all_b FROM sides GROUP BY ALL
),
distances AS (
    SELECT profile_date, field, SUM(abs(a / all_a - b / all_b)) / 2 AS distance
    FROM sides JOIN totals USING (profile_date, field) WHERE field <> 'amount' GROUP BY ALL
    UNION ALL
    SELECT profile_date, field, MAX(abs(a / all_a - b / all_b)) FROM (
        SELECT profile_date, field, SUM(a) OVER up_to AS a, SUM(b) OVER up_to AS b FROM sides WHERE field = 'amount'
        WINDOW up_to AS (PARTITION BY profile_date ORDER BY CAST(value AS DOUBLE))
    ) JOIN totals USING (profile_date, field) GROUP BY ALL
)
SELECT profile_date, field, distance, coalesce(distance > 0.1, false) AS drifted
FROM grid LEFT JOIN distances USING (profile_date, field)
