WITH c AS (SELECT * FROM (@clean@) e WHERE CAST(event_ts AS DATE) <= DATE '2026-10-19'),
last_event AS (
  SELECT patient_id, event_type AS last_event_type, event_ts AS last_event_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_ts DESC, event_id DESC, event_type DESC) AS rn
    FROM c
  ) WHERE rn = 1
)
SELECT a.patient_id, a.sends, a.delivered, a.failed, a.replies, a.clicks, a.first_sent_ts, a.last_sent_ts,
       l.last_event_type, l.last_event_ts,
       CAST(date_diff('day', CAST(a.last_sent_ts AS DATE), DATE '2026-10-19') AS BIGINT) AS days_since_last_send
FROM (
  SELECT patient_id,
         CAST(count(*) FILTER (WHERE event_type = 'SENT') AS BIGINT) AS sends,
         CAST(count(*) FILTER (WHERE event_type = 'DELIVERED') AS BIGINT) AS delivered,
         CAST(count(*) FILTER (WHERE event_type IN ('FAILED', 'UNDELIVERABLE')) AS BIGINT) AS failed,
         CAST(count(*) FILTER (WHERE event_type = 'REPLIED') AS BIGINT) AS replies,
         CAST(count(*) FILTER (WHERE event_type = 'CLICKED') AS BIGINT) AS clicks,
         min(event_ts) FILTER (WHERE event_type = 'SENT') AS first_sent_ts,
         max(event_ts) FILTER (WHERE event_type = 'SENT') AS last_sent_ts
  FROM c GROUP BY patient_id
) a JOIN last_event l ON l.patient_id = a.patient_id
