WITH clean AS (@clean@),
history AS (@patient_record_history@),
opt_out AS (SELECT patient_id, event_ts FROM clean WHERE event_type = 'OPT_OUT'),
sent AS (
  SELECT s.event_id, s.campaign_id, s.patient_id, s.event_ts, h.patient_id IS NOT NULL AS known,
         h.do_not_contact, h.consent_sms,
         (SELECT max(o.event_ts) FROM opt_out o WHERE o.patient_id = s.patient_id AND o.event_ts < s.event_ts) AS last_opt_out_ts
  FROM clean s
  LEFT JOIN history h ON h.patient_id = s.patient_id AND h.valid_from <= s.event_ts
                     AND (h.valid_to IS NULL OR h.valid_to > s.event_ts)
  WHERE s.event_type = 'SENT'
),
judged AS (
  SELECT *, [v FOR v IN [
           CASE WHEN NOT known THEN 'NO_RECORD' END,
           CASE WHEN known AND do_not_contact IS DISTINCT FROM false THEN 'DO_NOT_CONTACT' END,
           CASE WHEN known AND consent_sms IS DISTINCT FROM true THEN 'NO_CONSENT' END,
           CASE WHEN last_opt_out_ts IS NOT NULL THEN 'OPT_OUT' END] IF v IS NOT NULL] AS violations
  FROM sent
)
SELECT event_id, campaign_id, patient_id, event_ts, violations, last_opt_out_ts FROM judged WHERE len(violations) > 0
