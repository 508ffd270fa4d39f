WITH week AS (SELECT week_num, week_start_date FROM campaign_weeks WHERE campaign_id = 'FALL26_SMS_REMIND'),
leaving AS (
  SELECT week_start_date AS leaves
  FROM week JOIN (
    SELECT week_num FROM dispatch_ledger WHERE campaign_id = 'FALL26_SMS_REMIND' AND send_status IN ('PLANNED', 'SENT')
    UNION ALL
    SELECT week_num FROM (@plan_campaign@) p
  ) t USING (week_num)
),
curve AS (
  SELECT day, share_booked - lag(share_booked, 1, 0) OVER (ORDER BY day) AS rise
  FROM (@time_to_booking@) b WHERE campaign_id = 'FALL26_SMS_REMIND'
)
SELECT d::DATE AS load_date, (SELECT count(*) FROM leaving WHERE leaves = d::DATE) AS texts,
       coalesce((SELECT sum(rise) FROM leaving l JOIN curve c ON c.day = date_diff('day', l.leaves, d::DATE)), 0) AS expected_bookings
FROM (SELECT unnest(generate_series(min(week_start_date), max(week_start_date) + 28, INTERVAL 1 DAY)) AS d FROM week) s
