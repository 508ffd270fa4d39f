WITH sup AS (
  SELECT patient_id, suppression_reason FROM (
    SELECT *, row_number() OVER (
      PARTITION BY patient_id ORDER BY listed_ts DESC NULLS LAST, suppression_reason ASC NULLS LAST) AS rn
    FROM suppression_list
  ) WHERE rn = 1
)
SELECT q.selected_rank, q.patient_id, q.risk_tier,
       CASE WHEN s.patient_id IS NOT NULL THEN 'SUPPRESSED' ELSE 'SENT' END AS final_status,
       CASE WHEN s.patient_id IS NOT NULL THEN s.suppression_reason END AS suppression_reason
FROM (@queue@) q LEFT JOIN sup s ON s.patient_id = q.patient_id
