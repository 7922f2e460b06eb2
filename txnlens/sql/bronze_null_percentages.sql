SELECT field, CASE WHEN n = 0 THEN NULL ELSE 100.0 * absent / n END AS null_pct FROM (
    SELECT 'transaction_id' AS field, COUNT(*) FILTER (WHERE tid_kind IS NULL) AS absent, COUNT(*) AS n FROM members
    UNION ALL SELECT 'user_id', COUNT(*) FILTER (WHERE uid_kind IS NULL), COUNT(*) FROM members
    UNION ALL SELECT 'amount', COUNT(*) FILTER (WHERE amount_kind IS NULL), COUNT(*) FROM members
    UNION ALL SELECT 'location', COUNT(*) FILTER (WHERE json_type(txt, '$.location') IS NULL), COUNT(*) FROM members
)
