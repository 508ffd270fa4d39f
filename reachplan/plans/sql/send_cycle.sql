WITH rechecked AS (@rechecked@),
res AS (
  SELECT count(*) FILTER (WHERE week_num = 3) AS wr, count(*) AS cr FROM rechecked
  WHERE campaign_id = 'FALL26_SMS_REMIND' AND send_status IN ('PLANNED', 'SENT')
),
lim AS (
  SELECT least(greatest(c.weekly_target_count - res.wr, 0), greatest(c.cumulative_target_count - res.cr, 0)) AS n
  FROM campaign_weeks c, res WHERE c.campaign_id = 'FALL26_SMS_REMIND' AND c.week_num = 3
),
base AS (
  SELECT coalesce(max(selected_rank), 0) AS max_rank FROM rechecked
  WHERE campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3
),
pool AS (
  SELECT s.*, row_number() OVER (
    ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
  ) AS pos
  FROM (@scored@) s
  WHERE s.is_eligible = true
    AND NOT EXISTS (
      SELECT 1 FROM rechecked d
      WHERE d.campaign_id = 'FALL26_SMS_REMIND' AND d.patient_id = s.patient_id
        AND (d.send_status IN ('PLANNED', 'SENT', 'DISPLACED') OR d.week_num = 3))
),
backfill AS (
  SELECT 'dsp-' || substr(sha256('FALL26_SMS_REMIND:3:' || patient_id), 1, 32) AS dispatch_id,
         'FALL26_SMS_REMIND' AS campaign_id, CAST(3 AS BIGINT) AS week_num,
         TIMESTAMPTZ '2026-10-19 12:00:00+00' AS dispatch_ts, patient_id, risk_tier, weighted_priority_score,
         CAST(base.max_rank + pos AS BIGINT) AS selected_rank, 'PLANNED' AS send_status,
         CAST(NULL AS VARCHAR) AS suppression_reason
  FROM pool, lim, base WHERE pos <= lim.n
),
combined AS (SELECT * FROM rechecked UNION ALL SELECT * FROM backfill),
latest AS (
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
FROM combined d LEFT JOIN latest r ON r.dispatch_id = d.dispatch_id
