WITH agg AS (
  SELECT w.campaign_id, w.week_num,
         count(*) FILTER (WHERE e.event_type = 'SENT') AS sends,
         count(*) FILTER (WHERE e.event_type = 'OPT_OUT') AS opt_outs,
         count(*) FILTER (WHERE e.event_type = 'SCHEDULED') AS scheduled,
         count(*) FILTER (WHERE e.event_type = 'RESCHEDULED') AS rescheduled,
         count(*) FILTER (WHERE e.event_type = 'CANCELLED') AS cancelled,
         count(DISTINCT e.patient_id) AS distinct_patients
  FROM campaign_weeks w
  JOIN (@clean@) e ON e.campaign_id = w.campaign_id
   AND CAST(e.event_ts AS DATE) BETWEEN w.week_start_date AND w.week_end_date
  GROUP BY w.campaign_id, w.week_num
)
SELECT w.campaign_id, w.week_num, w.week_start_date,
       CAST(coalesce(a.sends, 0) AS BIGINT) AS sends,
       CAST(coalesce(a.opt_outs, 0) AS BIGINT) AS opt_outs,
       CAST(coalesce(a.scheduled, 0) AS BIGINT) AS scheduled,
       CAST(coalesce(a.rescheduled, 0) AS BIGINT) AS rescheduled,
       CAST(coalesce(a.cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(a.distinct_patients, 0) AS BIGINT) AS distinct_patients,
       CASE WHEN coalesce(a.sends, 0) = 0 THEN NULL
            ELSE CAST(a.scheduled AS DOUBLE) / CAST(a.sends AS DOUBLE) END AS booking_rate
FROM campaign_weeks w LEFT JOIN agg a ON a.campaign_id = w.campaign_id AND a.week_num = w.week_num
