, rules AS (
    SELECT
        (tid_kind IS NOT NULL AND tid_kind <> 'NULL' AND uid_kind IS NOT NULL AND uid_kind <> 'NULL'
         AND amount_kind IS NOT NULL AND amount_kind <> 'NULL' AND ts_kind IS NOT NULL AND ts_kind <> 'NULL')
            AS completeness,
        COALESCE(amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(amount_text AS DOUBLE) > 0, false) AS accuracy,
        COALESCE(json_type(txt, '$.credit_card') = 'VARCHAR'
                 AND regexp_full_match(card, '[0-9]{12,19}')
                 AND list_sum(list_transform(range(length(card)), lambda i: CASE WHEN i % 2 = 1
                         THEN (CASE WHEN 2 * CAST(substr(card, length(card) - i, 1) AS INTEGER) > 9
                                    THEN 2 * CAST(substr(card, length(card) - i, 1) AS INTEGER) - 9
                                    ELSE 2 * CAST(substr(card, length(card) - i, 1) AS INTEGER) END)
                         ELSE CAST(substr(card, length(card) - i, 1) AS INTEGER) END)) % 10 = 0, false) AS valid_card,
        COALESCE(epoch_us(received_at) - epoch_us(event_time) BETWEEN 0 AND 2000000, false) AS timeliness,
        COALESCE(json_type(txt, '$.location') = 'VARCHAR'
                 AND json_extract_string(txt, '$.location') IN ('Jakarta', 'Surabaya', 'Bandung', 'Medan', 'Semarang',
                                                                'Denpasar', 'Makassar', 'Palembang', 'Batam', 'Manado'),
                 false) AS known_location
    FROM (SELECT *, regexp_replace(json_extract_string(txt, '$.credit_card'), '[ \-]', '', 'g') AS card FROM parsed)
)
SELECT 'completeness' AS rule, COUNT(*) FILTER (WHERE completeness) AS passed, COUNT(*) FILTER (WHERE NOT completeness) AS failed FROM rules
UNION ALL SELECT 'accuracy', COUNT(*) FILTER (WHERE accuracy), COUNT(*) FILTER (WHERE NOT accuracy) FROM rules
UNION ALL SELECT 'valid_card', COUNT(*) FILTER (WHERE valid_card), COUNT(*) FILTER (WHERE NOT valid_card) FROM rules
UNION ALL SELECT 'timeliness', COUNT(*) FILTER (WHERE timeliness), COUNT(*) FILTER (WHERE NOT timeliness) FROM rules
UNION ALL SELECT 'known_location', COUNT(*) FILTER (WHERE known_location), COUNT(*) FILTER (WHERE NOT known_location) FROM rules
