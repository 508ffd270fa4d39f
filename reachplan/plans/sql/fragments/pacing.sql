WITH wk AS (
  SELECT campaign_id, week_num, count(*) AS reserved
  FROM dispatch_ledger WHERE send_status IN ('PLANNED', 'SENT')
  GROUP BY campaign_id, week_num
),
camp AS (SELECT campaign_id, sum(reserved) AS reserved FROM wk GROUP BY campaign_id),
base AS (
  SELECT c.campaign_id, c.week_num, c.weekly_target_count, c.cumulative_target_count,
         CAST(coalesce(camp.reserved, 0) AS BIGINT) AS cumulative_reserved,
         CAST(coalesce(wk.reserved, 0) AS BIGINT) AS week_reserved
  FROM campaign_weeks c
  LEFT JOIN wk ON wk.campaign_id = c.campaign_id AND wk.week_num = c.week_num
  LEFT JOIN camp ON camp.campaign_id = c.campaign_id
)
SELECT *,
       CAST(greatest(weekly_target_count - week_reserved, 0) AS BIGINT) AS weekly_remaining,
       CAST(greatest(cumulative_target_count - cumulative_reserved, 0) AS BIGINT) AS cumulative_remaining,
       CAST(least(greatest(weekly_target_count - week_reserved, 0),
                  greatest(cumulative_target_count - cumulative_reserved, 0)) AS BIGINT) AS selection_limit
FROM base
