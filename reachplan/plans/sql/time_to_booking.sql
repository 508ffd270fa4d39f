WITH event AS (SELECT * FROM (@clean@) e),
start AS (
  SELECT patient_id, campaign_id, min(event_ts) AS start_ts FROM event WHERE event_type = 'SENT' GROUP BY ALL
),
ended AS (
  SELECT s.campaign_id, b.ts IS NOT NULL AS is_booked,
         (epoch_us(coalesce(b.ts, (SELECT max(event_ts) FROM event))) - epoch_us(s.start_ts)) // 86400000000 AS days
  FROM start s, LATERAL (
    SELECT min(event_ts) AS ts FROM event e
    WHERE e.event_type = 'SCHEDULED' AND e.patient_id = s.patient_id AND e.campaign_id IS NOT DISTINCT FROM s.campaign_id
      AND e.event_ts >= s.start_ts
  ) b
),
span AS (
  SELECT campaign_id, unnest(range(max(days) + 1)) AS day FROM ended GROUP BY campaign_id
),
counted AS (
  SELECT s.campaign_id, s.day, count(*) AS at_risk, count(*) FILTER (days = day AND is_booked) AS booked,
         count(*) FILTER (days = day AND NOT is_booked) AS still_waiting
  FROM span s JOIN ended e ON e.campaign_id IS NOT DISTINCT FROM s.campaign_id AND e.days >= s.day
  GROUP BY ALL
)
SELECT campaign_id, day, at_risk, booked, still_waiting,
       1 - product(1 - booked / at_risk) OVER (PARTITION BY campaign_id ORDER BY day) AS share_booked
FROM counted
