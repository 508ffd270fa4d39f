WITH event AS (SELECT campaign_id, patient_id, event_type, event_ts::DATE AS day FROM (@clean@) e),
span AS (
  SELECT campaign_id, week_num, min(week_start_date) OVER (PARTITION BY campaign_id) AS first_day, week_end_date AS last_day
  FROM campaign_weeks
),
patient AS (
  SELECT s.campaign_id, s.week_num, e.patient_id, bool_or(event_type = 'SENT') AS sent,
         bool_or(event_type = 'SCHEDULED') AS booked, bool_or(event_type = 'OPT_OUT') AS opted_out
  FROM span s JOIN event e ON e.campaign_id = s.campaign_id AND e.day BETWEEN s.first_day AND s.last_day
  GROUP BY ALL
)
SELECT s.campaign_id, s.week_num, count(*) FILTER (sent)::DOUBLE AS reached,
       count(*) FILTER (sent AND booked)::DOUBLE AS reached_and_booked,
       count(*) FILTER (sent AND NOT opted_out)::DOUBLE AS reached_not_opted_out
FROM span s LEFT JOIN patient p USING (campaign_id, week_num)
GROUP BY ALL
