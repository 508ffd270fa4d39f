WITH clean AS (@clean@),
pair AS (
  SELECT r.event_id, r.campaign_id, r.patient_id, r.event_type, r.event_ts,
         count(s.event_id) AS sends_before, max({'ts': s.event_ts, 'id': s.event_id}) FILTER (s.event_id IS NOT NULL) AS send
  FROM clean r
  LEFT JOIN clean s ON s.event_type = 'SENT' AND s.patient_id = r.patient_id
                   AND s.campaign_id IS NOT DISTINCT FROM r.campaign_id AND s.event_ts <= r.event_ts
  WHERE r.event_type IN ('REPLIED', 'CLICKED', 'SCHEDULED', 'OPT_OUT')
  GROUP BY ALL
)
SELECT event_id, campaign_id, patient_id, event_type, event_ts, sends_before,
       send.id AS send_event_id, send.ts AS send_ts,
       (epoch_us(event_ts) - epoch_us(send.ts)) / 1e6 AS seconds_to_response
FROM pair
