, vals AS (SELECT abs(z_score) > 3 AS is_outlier, CAST(amount AS DOUBLE) AS v FROM zscores),
q AS (
    SELECT is_outlier, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY is_outlier
)
SELECT q.is_outlier, q1, median, q3,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS beyond
FROM vals JOIN q USING (is_outlier)
GROUP BY q.is_outlier, q1, median, q3
