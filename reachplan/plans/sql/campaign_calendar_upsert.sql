WITH src AS (
  SELECT 'FALL26_SMS_PEDS' AS campaign_id, CAST(k AS BIGINT) AS week_num,
         CAST(DATE '2026-10-19' + CAST(7 * (k - 1) AS INTEGER) AS DATE) AS week_start_date,
         CAST(DATE '2026-10-19' + CAST(7 * (k - 1) + 6 AS INTEGER) AS DATE) AS week_end_date,
         CAST(k AS DOUBLE) / 5.0::DOUBLE AS cumulative_target_pct,
         CAST(200 * k AS BIGINT) AS cumulative_target_count,
         CAST(200 AS BIGINT) AS weekly_target_count
  FROM range(1, 6) t(k)
)
SELECT * FROM campaign_weeks c
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.campaign_id = c.campaign_id AND s.week_num = c.week_num)
UNION ALL
SELECT * FROM src
