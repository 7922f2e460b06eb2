SELECT COUNT(*) AS outlier_count, COUNT(*) > 5 AS alert FROM outliers
