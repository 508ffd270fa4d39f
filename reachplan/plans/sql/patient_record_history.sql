WITH version AS (
  SELECT patient_id, intake_ts,
         first({'t': upper(risk_tier), 'c': consent_sms, 'd': do_not_contact, 'p': phone_e164}
               ORDER BY _ingested_at DESC NULLS LAST,
                        CASE WHEN do_not_contact THEN 0 WHEN do_not_contact IS NULL THEN 1 ELSE 2 END,
                        CASE WHEN consent_sms THEN 2 WHEN consent_sms IS NULL THEN 1 ELSE 0 END,
                        upper(risk_tier) DESC NULLS LAST, phone_e164 DESC NULLS LAST) AS r
  FROM patient_intake GROUP BY patient_id, intake_ts
),
run AS (
  -- Versions of a run share the difference between their place among all and among equal ones.
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY intake_ts)
          - row_number() OVER (PARTITION BY patient_id, r.t, r.c, r.d, r.p ORDER BY intake_ts) AS run
  FROM version
),
period AS (
  SELECT patient_id, min(intake_ts) AS valid_from, r.t, r.c, r.d, r.p, count(*) AS n
  FROM run GROUP BY patient_id, run, r.t, r.c, r.d, r.p
)
SELECT patient_id, valid_from, lead(valid_from) OVER (PARTITION BY patient_id ORDER BY valid_from) AS valid_to,
       t AS risk_tier, c AS consent_sms, d AS do_not_contact, p AS phone_e164, n AS version_count
FROM period
