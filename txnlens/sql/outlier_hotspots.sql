SELECT location, COUNT(*) AS outlier_count FROM outliers WHERE location IS NOT NULL
GROUP BY location ORDER BY outlier_count DESC, location LIMIT 10
