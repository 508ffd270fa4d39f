WITH st AS (
  SELECT campaign_id, week_num,
         count(*) FILTER (WHERE send_status = 'PLANNED') AS planned_sends,
         count(*) FILTER (WHERE send_status = 'SENT') AS sent_count
  FROM dispatch_ledger GROUP BY campaign_id, week_num
)
SELECT c.campaign_id, c.week_num, c.week_start_date, c.week_end_date, c.cumulative_target_pct,
       c.cumulative_target_count, c.weekly_target_count,
       CAST(coalesce(st.planned_sends, 0) AS BIGINT) AS planned_sends,
       CAST(coalesce(st.sent_count, 0) AS BIGINT) AS sent_count,
       p.selection_limit AS remaining_capacity,
       CASE WHEN p.weekly_remaining <= p.cumulative_remaining THEN 'WEEKLY' ELSE 'CUMULATIVE' END AS capacity_rule
FROM campaign_weeks c
LEFT JOIN st ON st.campaign_id = c.campaign_id AND st.week_num = c.week_num
LEFT JOIN (@pacing@) p ON p.campaign_id = c.campaign_id AND p.week_num = c.week_num
