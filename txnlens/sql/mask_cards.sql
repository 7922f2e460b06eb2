SELECT source_partition, source_offset, '****-****-****-' || right(credit_card, 4) AS masked_card FROM silver
