SELECT source_partition, source_offset, left(name, 1) || '****' || right(name, 1) AS masked_name FROM silver
