, firsts AS (
    SELECT amount, simulated FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, topic_partition, msg_offset) AS rn FROM kept
    ) WHERE rn = 1 OR transaction_id IS NULL
),
counts AS (
    SELECT t.amount AS threshold, COUNT(f.amount) AS flagged, COUNT(f.amount) FILTER (WHERE f.simulated) AS caught
    FROM (SELECT DISTINCT amount FROM firsts) t LEFT JOIN firsts f ON f.amount > t.amount
    GROUP BY t.amount
)
SELECT threshold, flagged, caught, flagged - caught AS false_alarms, caught / nullif(flagged, 0) AS "precision",
       caught / nullif((SELECT COUNT(*) FROM firsts WHERE simulated), 0) AS recall
FROM counts
