SELECT selected_rank, patient_id, risk_tier, final_status, suppression_reason
FROM (
  SELECT *, coalesce(sum(CASE WHEN final_status = 'SENT' THEN 1 ELSE 0 END) OVER (
           ORDER BY selected_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sent_before
  FROM (@statused_queue@) q
)
WHERE sent_before < 500
