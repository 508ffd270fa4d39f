SELECT 'INTAKE' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM patient_intake
UNION ALL SELECT 'VIP', CAST(count(*) AS BIGINT) FROM vip_arrivals
UNION ALL SELECT 'OUTCOME', CAST(count(*) AS BIGINT) FROM outreach_outcomes_raw
