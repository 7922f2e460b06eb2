SELECT CASE WHEN json_type(txt, '$.location') = 'VARCHAR' THEN json_extract_string(txt, '$.location') END AS location,
       COUNT(*) AS transaction_count,
       SUM(CASE WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trim(amount_text) AS DOUBLE) END)
           AS total_amount,
       AVG(CASE WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(trim(amount_text) AS DOUBLE) END)
           AS avg_amount
FROM members
GROUP BY 1
