WITH event AS (SELECT * FROM (@clean@) e),
first_text AS (
  SELECT patient_id, campaign_id, min(event_ts) AS start FROM event WHERE event_type = 'SENT' GROUP BY ALL
),
since AS (
  SELECT f.*, e.event_type, e.event_ts
  FROM first_text f JOIN event e
    ON e.patient_id = f.patient_id AND e.campaign_id IS NOT DISTINCT FROM f.campaign_id AND e.event_ts >= f.start
),
patient AS (
  SELECT campaign_id, patient_id, start, list(DISTINCT event_type) AS did,
         coalesce(max(event_ts) FILTER (event_type = 'CANCELLED') >= max(event_ts) FILTER (event_type = 'SCHEDULED'), false) AS gave_up
  FROM since GROUP BY ALL
)
SELECT campaign_id, start::DATE AS first_text_date, count(*) AS texted,
       count(*) FILTER ('DELIVERED' IN did) AS delivered, count(*) FILTER (list_has_any(did, ['REPLIED', 'CLICKED'])) AS engaged,
       count(*) FILTER ('SCHEDULED' IN did) AS booked, count(*) FILTER ('SCHEDULED' IN did AND NOT gave_up) AS still_booked,
       count(*) FILTER ('OPT_OUT' IN did) AS opted_out, engaged / texted AS engagement_rate, booked / texted AS booking_rate
FROM patient GROUP BY ALL
