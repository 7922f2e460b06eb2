SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE abs(z_score) > 3) AS outlier_rows,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * COUNT(*) FILTER (WHERE abs(z_score) > 3) / COUNT(*) END
           AS outlier_pct
FROM zscores
