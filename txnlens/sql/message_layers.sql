-- Layers of txn_messages with the as-of time 2024-01-30 23:59:59.
WITH decoded AS (
    SELECT topic_partition, msg_offset, msg_key, received_at, TRY(decode(msg_value)) AS txt
    FROM txn_messages
    WHERE msg_value IS NOT NULL
),
accepted AS (
    SELECT * FROM decoded
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
      AND len(json_keys(txt)) = len(list_distinct(json_keys(txt)))
      AND NOT regexp_matches(txt, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
),
members AS (
    SELECT *,
        json_type(txt, '$.transaction_id') AS tid_kind,
        json_type(txt, '$.user_id') AS uid_kind,
        json_type(txt, '$.amount') AS amount_kind,
        json_extract_string(txt, '$.amount') AS amount_text,
        json_type(txt, '$.timestamp') AS ts_kind,
        json_extract_string(txt, '$.timestamp') AS ts_text
    FROM accepted
),
parsed AS (
    SELECT *,
        CASE WHEN amount_kind = 'BOOLEAN' THEN (CASE WHEN amount_text = 'true' THEN 1 ELSE 0 END)::DECIMAL(38, 20)
             WHEN amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                 THEN TRY_CAST(trim(amount_text) AS DECIMAL(38, 20))
        END AS raw_amount,
        CASE WHEN ts_kind = 'VARCHAR'
                  AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
             THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP)
        END AS event_time
    FROM members
),
flagged AS (
    SELECT *,
        CASE WHEN tid_kind IS NULL OR tid_kind = 'NULL' THEN 'MISSING' END AS tid_code,
        CASE WHEN uid_kind IS NULL OR uid_kind = 'NULL' THEN 'MISSING' END AS uid_code,
        CASE WHEN amount_kind IS NULL
                  OR (amount_kind = 'BOOLEAN' AND amount_text = 'false')
                  OR (amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(amount_text AS DOUBLE) <= 0)
                 THEN 'INVALID_VALUE_NON_POSITIVE'
             WHEN amount_kind = 'NULL' THEN 'MISSING'
        END AS amount_code,
        CASE WHEN event_time IS NULL THEN 'INVALID_FORMAT'
             WHEN event_time > TIMESTAMP '2024-01-30 23:59:59' THEN 'FUTURE_DATE'
        END AS ts_code,
        TRY_CAST(ROUND(raw_amount, 2) AS DECIMAL(15, 2)) AS money
    FROM parsed
),
bronze AS (
    SELECT topic_partition AS source_partition, msg_offset AS source_offset, txt AS raw_payload,
           received_at AS ingestion_timestamp, tid_code, uid_code, amount_code, ts_code,
           (tid_code IS NOT NULL OR uid_code IS NOT NULL OR amount_code IS NOT NULL OR ts_code IS NOT NULL) AS has_flags
    FROM flagged
),
typed AS (
    SELECT topic_partition, msg_offset, received_at,
        json_extract_string(txt, '$.transaction_id') AS transaction_id,
        json_extract_string(txt, '$.user_id') AS user_id,
        json_extract_string(txt, '$.name') AS name,
        json_extract_string(txt, '$.credit_card') AS credit_card,
        money AS amount,
        raw_amount,
        json_extract_string(txt, '$.location') AS location,
        event_time AS "timestamp",
        json_extract_string(txt, '$.device_id') AS device_id,
        json_extract_string(txt, '$.ip_address') AS ip_address,
        json_extract_string(txt, '$.merchant') AS merchant,
        json_extract_string(txt, '$.category') AS category,
        coalesce(lower(json_extract_string(txt, '$.is_fraud_simulated')) = 'true', false) AS simulated,
        (tid_code IS NOT NULL OR uid_code IS NOT NULL OR amount_code IS NOT NULL OR ts_code IS NOT NULL) AS has_flags
    FROM flagged
    WHERE NOT (amount_kind IS NOT NULL AND amount_kind <> 'NULL' AND money IS NULL)
      AND NOT (ts_kind IS NOT NULL AND ts_kind <> 'NULL' AND event_time IS NULL)
),
kept AS (
    SELECT *, ROUND(raw_amount, 0) AS whole FROM typed WHERE ROUND(raw_amount, 0) > 0
),
silver AS (
    SELECT topic_partition AS source_partition, msg_offset AS source_offset, transaction_id, user_id, name,
        credit_card, amount, location, "timestamp", device_id, ip_address, merchant, category,
        (whole > 50000000 OR simulated) AS is_fraud,
        CASE WHEN whole > 50000000 THEN 'High amount (>50M)' WHEN simulated THEN 'Simulated fraud pattern' END
            AS fraud_reason,
        (CASE WHEN whole > 50000000 THEN 95 WHEN whole > 10000000 THEN 70 WHEN whole > 5000000 THEN 40 ELSE 10 END
            )::DECIMAL(5, 2) AS risk_score,
        CASE WHEN location IN ('Jakarta', 'Surabaya') THEN 'HIGH' WHEN location IN ('Bandung', 'Medan') THEN 'MEDIUM'
             ELSE 'LOW' END AS location_risk_level,
        CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
        CAST(dayofweek("timestamp") AS INTEGER) AS day_of_week,
        received_at AS bronze_ingestion_time,
        TIMESTAMP '2024-01-30 23:59:59' AS silver_processed_time,
        (CASE WHEN has_flags THEN 90 ELSE 100 END)::DECIMAL(5, 2) AS data_quality_score
    FROM kept
),
zscores AS (
    SELECT source_partition, source_offset, transaction_id, user_id, amount, location, is_fraud,
        CASE WHEN user_id IS NULL OR n <= 1 OR sd IS NULL OR sd = 0 OR raw_z IS NULL OR isnan(raw_z) OR isinf(raw_z)
             THEN 0.0 ELSE raw_z END AS z_score
    FROM (
        SELECT *, (x - AVG(x) OVER u) / STDDEV_SAMP(x) OVER u AS raw_z, COUNT(*) OVER u AS n,
               STDDEV_SAMP(x) OVER u AS sd
        FROM (SELECT *, ln(1 + CAST(amount AS DOUBLE)) AS x FROM silver
              WHERE "timestamp" >= TIMESTAMP '2023-12-31 00:00:00')
        WINDOW u AS (PARTITION BY user_id)
    )
),
outliers AS (
    SELECT *, true AS is_outlier FROM zscores WHERE abs(z_score) > 3
),
days AS (
    SELECT CAST("timestamp" AS DATE) AS summary_date, * FROM silver WHERE "timestamp" IS NOT NULL
),
daily AS (
    SELECT d.summary_date, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
           ROUND(100.0 * COUNT(*) FILTER (WHERE is_fraud) / COUNT(*), 2)::DECIMAL(5, 2) AS fraud_rate,
           SUM(amount)::DECIMAL(15, 2) AS total_amount,
           COALESCE(SUM(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(15, 2) AS fraud_amount,
           ROUND(AVG(risk_score), 2)::DECIMAL(5, 2) AS avg_risk_score,
           ANY_VALUE(loc.top_fraud_location) AS top_fraud_location, ANY_VALUE(hr.top_fraud_hour) AS top_fraud_hour,
           COUNT(DISTINCT user_id) AS unique_users_affected
    FROM days d
    LEFT JOIN (
        SELECT summary_date, arg_min(location, (-n, location)) AS top_fraud_location FROM (
            SELECT summary_date, location, COUNT(*) AS n FROM days WHERE location IS NOT NULL GROUP BY 1, 2
        ) GROUP BY 1
    ) loc USING (summary_date)
    LEFT JOIN (
        SELECT summary_date, arg_min(hour_of_day, (-n, hour_of_day)) AS top_fraud_hour FROM (
            SELECT summary_date, hour_of_day, COUNT(*) AS n FROM days WHERE hour_of_day IS NOT NULL GROUP BY 1, 2
        ) GROUP BY 1
    ) hr USING (summary_date)
    GROUP BY d.summary_date
),
location_risk AS (
    SELECT location, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions,
           ROUND(100.0 * COUNT(*) FILTER (WHERE is_fraud) / COUNT(*), 2)::DECIMAL(5, 2) AS fraud_rate,
           SUM(amount)::DECIMAL(15, 2) AS total_amount,
           CASE WHEN 100 * COUNT(*) FILTER (WHERE is_fraud) > 10 * COUNT(*) THEN 'CRITICAL'
                WHEN 100 * COUNT(*) FILTER (WHERE is_fraud) > 5 * COUNT(*) THEN 'HIGH'
                WHEN 100 * COUNT(*) FILTER (WHERE is_fraud) > 2 * COUNT(*) THEN 'MEDIUM'
                ELSE 'LOW' END AS risk_level
    FROM silver
    WHERE "timestamp" >= TIMESTAMP '2024-01-23 23:59:59'
    GROUP BY location
),
daily_merged AS (
    SELECT * FROM daily_summary_prior
    WHERE summary_date NOT IN (SELECT summary_date FROM daily WHERE summary_date = DATE '2024-01-30')
    UNION ALL
    SELECT *, TIMESTAMP '2024-01-30 23:59:59' AS updated_at FROM daily WHERE summary_date = DATE '2024-01-30'
),
location_merged AS (
    SELECT * FROM location_risk_prior p
    WHERE NOT EXISTS (SELECT 1 FROM location_risk r WHERE r.location IS NOT DISTINCT FROM p.location)
    UNION ALL
    SELECT *, TIMESTAMP '2024-01-30 23:59:59' AS last_updated FROM location_risk
),
masked AS (
    SELECT source_partition, source_offset, transaction_id, user_id,
           left(name, 1) || '****' || right(name, 1) AS name,
           '****-****-****-' || right(credit_card, 4) AS credit_card,
           amount, location, "timestamp", device_id,
           CASE WHEN ip_address IS NULL THEN NULL
                WHEN strpos(ip_address, '.') > 0 THEN split_part(ip_address, '.', 1) || '.***.***.***'
                ELSE '***.***.***.***' END AS ip_address,
           merchant, category, is_fraud, fraud_reason, risk_score, location_risk_level, hour_of_day, day_of_week,
           bronze_ingestion_time, silver_processed_time, data_quality_score
    FROM silver
),
