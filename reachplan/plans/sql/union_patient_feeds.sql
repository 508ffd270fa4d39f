SELECT 'INTAKE' AS feed, patient_id, intake_ts AS snapshot_ts, risk_tier, risk_score_raw, consent_sms,
       do_not_contact, phone_e164, last_pcp_visit_dt, chronic_condition_count, no_show_count_12m,
       CAST(NULL AS VARCHAR) AS vip_reason
FROM patient_intake
UNION ALL
SELECT 'VIP', patient_id, arrival_ts, risk_tier, CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN), CAST(NULL AS BOOLEAN),
       CAST(NULL AS VARCHAR), CAST(NULL AS DATE), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), vip_reason
FROM vip_arrivals
