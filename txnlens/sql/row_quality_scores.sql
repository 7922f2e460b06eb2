SELECT source_partition, source_offset, (CASE WHEN has_flags THEN 90 ELSE 100 END)::DECIMAL(5, 2) AS data_quality_score
FROM bronze
