WITH judged AS (
  SELECT l.*, [v FOR v IN [
    CASE WHEN campaign_id IS NULL OR week_num IS NULL OR patient_id IS NULL OR dispatch_id IS NULL
         THEN 'dq_dispatch_missing_keys' END,
    CASE WHEN coalesce(risk_tier, '') NOT IN ('VIP', 'HIGH') THEN 'dq_dispatch_bad_tier' END,
    CASE WHEN copies > 1 THEN 'dq_dispatch_duplicates' END,
    CASE WHEN (campaign_id, week_num) IN (SELECT (campaign_id, week_num) FROM (@dq_weekly_cap@) w) THEN 'dq_weekly_cap' END,
    CASE WHEN (campaign_id, week_num) IN (SELECT (campaign_id, week_num) FROM (@dq_cumulative_cap@) c) THEN 'dq_cumulative_cap' END
  ] IF v IS NOT NULL] AS failed_checks
  FROM (SELECT *, count(*) OVER (PARTITION BY campaign_id, week_num, patient_id) AS copies FROM dispatch_ledger) l
  WHERE send_status = 'PLANNED'
)
SELECT dispatch_id, campaign_id, week_num, patient_id, failed_checks, len(failed_checks) = 0 AS released,
       CASE WHEN len(failed_checks) = 0
            THEN CAST(json_object('campaign_id', campaign_id, 'patient_id', patient_id,
                                  'channel', 'sms', 'message_type', 'reminder') AS VARCHAR) END AS payload
FROM judged
