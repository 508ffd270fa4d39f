WITH latest AS (
  SELECT dispatch_id, status_code FROM (
    SELECT *, row_number() OVER (PARTITION BY dispatch_id ORDER BY receipt_ts DESC, receipt_id DESC) AS rn
    FROM send_receipts WHERE dispatch_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT d.dispatch_id, d.campaign_id, d.week_num, d.dispatch_ts, d.patient_id, d.risk_tier,
       d.weighted_priority_score, d.selected_rank,
       CASE WHEN d.send_status = 'PLANNED' AND r.dispatch_id IS NOT NULL
            THEN CASE WHEN r.status_code IN (200, 202) THEN 'SENT' ELSE 'FAILED' END
            ELSE d.send_status END AS send_status,
       d.suppression_reason
FROM dispatch_ledger d LEFT JOIN latest r ON r.dispatch_id = d.dispatch_id
