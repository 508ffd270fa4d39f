WITH cand AS (@candidates@)
SELECT * FROM dispatch_ledger
UNION ALL
SELECT c.* FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM dispatch_ledger d
  WHERE d.campaign_id = c.campaign_id AND d.week_num = c.week_num AND d.patient_id = c.patient_id)
