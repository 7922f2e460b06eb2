SELECT source_partition, source_offset,
       CASE WHEN ip_address IS NULL THEN NULL
            WHEN strpos(ip_address, '.') > 0 THEN split_part(ip_address, '.', 1) || '.***.***.***'
            ELSE '***.***.***.***' END AS masked_ip
FROM silver
