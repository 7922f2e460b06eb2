SELECT source_partition, source_offset,
       CASE WHEN credit_card IS NULL OR length(credit_card) < 4 THEN 'INVALID'
            ELSE '****-****-****-' || right(credit_card, 4) END AS masked_card
FROM silver
