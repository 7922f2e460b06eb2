SELECT r.role, s.source_partition, s.source_offset, s.transaction_id,
       CASE WHEN r.role = 'DATA_AUDITOR' THEN s.name ELSE m.name END AS name,
       CASE WHEN r.role = 'DATA_AUDITOR' THEN s.credit_card ELSE m.credit_card END AS credit_card,
       CASE WHEN r.role = 'DATA_AUDITOR' THEN s.ip_address ELSE m.ip_address END AS ip_address,
       s.location
FROM silver s JOIN masked m USING (source_partition, source_offset)
CROSS JOIN (VALUES ('FRAUD_ANALYST'), ('DATA_AUDITOR'), ('FRAUD_ADMIN')) r(role)
