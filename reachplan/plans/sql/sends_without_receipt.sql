SELECT DISTINCT dispatch_id, campaign_id, week_num, patient_id, dispatch_ts, dispatch_ts + INTERVAL 24 HOUR AS deadline_ts
FROM dispatch_ledger l
WHERE dispatch_id IS NOT NULL AND send_status IN ('PLANNED', 'SENT', 'FAILED')
  AND dispatch_ts + INTERVAL 24 HOUR <= (SELECT max(receipt_ts) FROM send_receipts)
  AND NOT EXISTS (
    SELECT 1 FROM send_receipts r
    WHERE r.dispatch_id = l.dispatch_id AND r.receipt_ts BETWEEN l.dispatch_ts AND l.dispatch_ts + INTERVAL 24 HOUR
  )
