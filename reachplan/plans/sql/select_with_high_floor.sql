WITH lim AS (
  SELECT selection_limit AS n, selection_limit // 4 AS fl FROM (@pacing@) p
  WHERE campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3
),
pool AS (
  SELECT s.* FROM (@scored@) s
  WHERE s.is_eligible = true
    AND NOT EXISTS (
      SELECT 1 FROM dispatch_ledger d
      WHERE d.campaign_id = 'FALL26_SMS_REMIND' AND d.send_status IN ('PLANNED', 'SENT', 'DISPLACED')
        AND d.patient_id = s.patient_id)
),
high AS (
  SELECT p.*, true AS via_floor FROM (
    SELECT *, row_number() OVER (
      ORDER BY isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id) AS hp
    FROM pool WHERE risk_tier = 'HIGH'
  ) p, lim WHERE hp <= least(lim.fl, lim.n)
),
rest AS (
  SELECT r.*, false AS via_floor FROM (
    SELECT *, row_number() OVER (
      ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
    ) AS rp
    FROM pool WHERE patient_id NOT IN (SELECT patient_id FROM high)
  ) r, lim WHERE rp <= lim.n - (SELECT count(*) FROM high)
),
chosen AS (
  SELECT patient_id, risk_tier, risk_tier_rank, weighted_priority_score, via_floor FROM high
  UNION ALL
  SELECT patient_id, risk_tier, risk_tier_rank, weighted_priority_score, via_floor FROM rest
)
SELECT patient_id, risk_tier, weighted_priority_score,
       CAST(row_number() OVER (
         ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
       ) AS BIGINT) AS selected_rank,
       via_floor
FROM chosen
