WITH led AS (
  SELECT campaign_id, week_num,
         count(*) FILTER (WHERE send_status IN ('PLANNED', 'SENT')) AS reserved,
         count(*) FILTER (WHERE send_status = 'SENT') AS ledger_sent
  FROM dispatch_ledger GROUP BY campaign_id, week_num
),
obs AS (
  SELECT w.campaign_id, w.week_num,
         count(*) FILTER (WHERE e.event_type = 'SENT') AS sends,
         count(*) FILTER (WHERE e.event_type = 'SCHEDULED') AS bookings,
         count(*) FILTER (WHERE e.event_type = 'OPT_OUT') AS opt_outs,
         count(DISTINCT e.patient_id) FILTER (WHERE e.event_type = 'SENT') AS patients_reached
  FROM campaign_weeks w
  JOIN (@clean@) e ON e.campaign_id = w.campaign_id
   AND CAST(e.event_ts AS DATE) BETWEEN w.week_start_date AND w.week_end_date
  GROUP BY w.campaign_id, w.week_num
)
SELECT w.campaign_id, w.week_num, w.weekly_target_count,
       CAST(coalesce(l.reserved, 0) AS BIGINT) AS reserved,
       CAST(coalesce(l.ledger_sent, 0) AS BIGINT) AS ledger_sent,
       CAST(coalesce(o.sends, 0) AS BIGINT) AS sends,
       CAST(coalesce(o.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(o.opt_outs, 0) AS BIGINT) AS opt_outs,
       CAST(coalesce(o.patients_reached, 0) AS BIGINT) AS patients_reached,
       CASE WHEN w.weekly_target_count = 0 THEN NULL
            ELSE CAST(coalesce(l.reserved, 0) AS DOUBLE) / CAST(w.weekly_target_count AS DOUBLE) END AS cap_used
FROM campaign_weeks w
LEFT JOIN led l ON l.campaign_id = w.campaign_id AND l.week_num = w.week_num
LEFT JOIN obs o ON o.campaign_id = w.campaign_id AND o.week_num = w.week_num
