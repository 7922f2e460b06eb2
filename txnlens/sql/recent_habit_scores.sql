, firsts AS (
    SELECT source_partition, source_offset, user_id, amount, CAST("timestamp" AS DATE) AS day, ln(1 + CAST(amount AS DOUBLE)) AS x FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY bronze_ingestion_time, source_partition, source_offset) AS rn
        FROM silver
    ) WHERE (rn = 1 OR transaction_id IS NULL) AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
weighed AS (
    SELECT a.*, b.x AS past, power(0.5, (a.day - b.day) / 7) AS w FROM firsts a LEFT JOIN firsts b ON b.user_id = a.user_id AND b.day < a.day
),
means AS (
    SELECT *, SUM(w * past) OVER own / SUM(w) OVER own AS usual FROM weighed
    WINDOW own AS (PARTITION BY source_partition, source_offset)
),
known AS (
    SELECT source_partition, source_offset, user_id, amount, x, COUNT(past) AS history_rows, usual,
           CASE WHEN MIN(past) = MAX(past) THEN 0 ELSE sqrt(SUM(w * (past - usual) ** 2) / SUM(w)) END AS spread
    FROM means GROUP BY ALL
)
SELECT source_partition, source_offset, user_id, amount, history_rows, usual, CASE WHEN history_rows > 0 THEN spread END AS spread,
       CASE WHEN spread > 0 THEN (x - usual) / spread END AS z_score,
       coalesce(spread > 0 AND abs((x - usual) / spread) > 3, false) AS is_unusual
FROM known
