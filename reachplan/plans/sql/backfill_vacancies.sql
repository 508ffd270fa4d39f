WITH lim AS (
  SELECT selection_limit FROM (@pacing@) p WHERE campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3
),
base AS (
  SELECT coalesce(max(selected_rank), 0) AS max_rank FROM dispatch_ledger
  WHERE campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3
),
pool AS (
  SELECT s.* FROM (@scored@) s
  WHERE s.is_eligible = true
    AND NOT EXISTS (
      SELECT 1 FROM dispatch_ledger d
      WHERE d.campaign_id = 'FALL26_SMS_REMIND' AND d.patient_id = s.patient_id
        AND (d.send_status IN ('PLANNED', 'SENT', 'DISPLACED') OR d.week_num = 3))
),
ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
  ) AS pos
  FROM pool
)
SELECT 'dsp-' || substr(sha256('FALL26_SMS_REMIND:3:' || patient_id), 1, 32) AS dispatch_id,
       'FALL26_SMS_REMIND' AS campaign_id, CAST(3 AS BIGINT) AS week_num,
       TIMESTAMPTZ '2026-10-19 12:00:00+00' AS dispatch_ts, patient_id, risk_tier, weighted_priority_score,
       CAST(base.max_rank + pos AS BIGINT) AS selected_rank, 'PLANNED' AS send_status,
       CAST(NULL AS VARCHAR) AS suppression_reason
FROM ranked, lim, base
WHERE pos <= lim.selection_limit
