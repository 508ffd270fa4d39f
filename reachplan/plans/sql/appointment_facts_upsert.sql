WITH src AS (
  SELECT event_id AS outcome_id, campaign_id, patient_id, event_ts, event_type, appointment_id, appointment_dt
  FROM (@clean@) c
  WHERE event_type IN ('SCHEDULED', 'RESCHEDULED', 'CANCELLED')
)
SELECT * FROM appointment_facts a WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.outcome_id = a.outcome_id)
UNION ALL
SELECT * FROM src
