, named AS (
    SELECT DISTINCT kind, value, user_id FROM account_details WHERE user_id IS NOT NULL AND value <> ''
),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM named a JOIN named b USING (kind, value) WHERE a.user_id <> b.user_id
),
firsts AS (
    SELECT user_id, amount, is_fraud FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY bronze_ingestion_time, source_partition, source_offset) AS rn
        FROM silver
    ) WHERE rn = 1 OR transaction_id IS NULL
),
ring_members AS (
    SELECT a AS user_id, least(a, MIN(b)) AS ring_id FROM (
        WITH RECURSIVE reach AS (
            SELECT a, b FROM links
            UNION
            SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
        )
        SELECT * FROM reach
    ) GROUP BY a
)
SELECT ring_id, COUNT(DISTINCT m.user_id) AS customers, COUNT(f.amount) AS transactions,
       COUNT(*) FILTER (WHERE f.is_fraud) AS fraud_transactions,
       coalesce(SUM(f.amount) FILTER (WHERE f.is_fraud), 0)::DECIMAL(25, 2) AS fraud_amount
FROM ring_members m LEFT JOIN firsts f ON f.user_id = m.user_id
GROUP BY ring_id
