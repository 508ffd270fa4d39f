WITH RECURSIVE wk AS (
  SELECT week_num, count(*) AS reserved FROM dispatch_ledger
  WHERE campaign_id = 'FALL26_SMS_REMIND' AND send_status IN ('PLANNED', 'SENT')
  GROUP BY week_num
),
cal AS (
  SELECT c.week_num, c.weekly_target_count, c.cumulative_target_count,
         coalesce((SELECT sum(reserved) FROM wk WHERE wk.week_num = c.week_num), 0) AS reserved_w,
         coalesce((SELECT sum(reserved) FROM wk), 0) AS reserved_all,
         row_number() OVER (ORDER BY c.week_num) AS idx
  FROM campaign_weeks c WHERE c.campaign_id = 'FALL26_SMS_REMIND'
),
fold(idx, week_num, take, planned_after) AS (
  SELECT idx, week_num,
         CAST(least(greatest(weekly_target_count - reserved_w, 0),
                    greatest(cumulative_target_count - reserved_all, 0)) AS BIGINT),
         CAST(least(greatest(weekly_target_count - reserved_w, 0),
                    greatest(cumulative_target_count - reserved_all, 0)) AS BIGINT)
  FROM cal WHERE idx = 1
  UNION ALL
  SELECT c.idx, c.week_num,
         CAST(least(greatest(c.weekly_target_count - c.reserved_w, 0),
                    greatest(c.cumulative_target_count - c.reserved_all - f.planned_after, 0)) AS BIGINT),
         CAST(f.planned_after + least(greatest(c.weekly_target_count - c.reserved_w, 0),
                    greatest(c.cumulative_target_count - c.reserved_all - f.planned_after, 0)) AS BIGINT)
  FROM fold f JOIN cal c ON c.idx = f.idx + 1
),
pool AS (
  SELECT s.*, row_number() OVER (
    ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
  ) AS pos
  FROM (@scored@) s
  WHERE s.is_eligible = true
    AND NOT EXISTS (SELECT 1 FROM dispatch_ledger d
                    WHERE d.campaign_id = 'FALL26_SMS_REMIND' AND d.patient_id = s.patient_id)
)
SELECT 'dsp-' || substr(sha256('FALL26_SMS_REMIND:' || CAST(f.week_num AS VARCHAR) || ':' || p.patient_id), 1, 32)
         AS dispatch_id,
       'FALL26_SMS_REMIND' AS campaign_id, CAST(f.week_num AS BIGINT) AS week_num,
       TIMESTAMPTZ '2026-10-19 08:00:00+00' AS dispatch_ts, p.patient_id, p.risk_tier,
       p.weighted_priority_score, CAST(p.pos - (f.planned_after - f.take) AS BIGINT) AS selected_rank,
       'PLANNED' AS send_status
FROM pool p JOIN fold f ON p.pos > f.planned_after - f.take AND p.pos <= f.planned_after
