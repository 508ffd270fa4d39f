WITH RECURSIVE held AS (
  SELECT patient_id, phone_e164, valid_from, coalesce(valid_to, TIMESTAMPTZ '9999-12-31') AS until
  FROM (@patient_record_history@) h
  WHERE regexp_full_match(phone_e164, '\+[1-9][0-9]{7,14}')
),
link AS (
  SELECT DISTINCT a.patient_id AS a, b.patient_id AS b
  FROM held a JOIN held b USING (phone_e164)
  WHERE a.valid_from < b.until AND b.valid_from < a.until
),
reach AS (
  SELECT a, b FROM link
  UNION
  SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
),
opted AS (
  SELECT patient_id, min(event_ts) AS ts FROM (@clean@) e WHERE event_type = 'OPT_OUT' GROUP BY patient_id
),
member AS (
  SELECT a AS patient_id, min(b) AS group_id FROM reach GROUP BY a
  UNION
  SELECT patient_id, patient_id FROM opted WHERE patient_id NOT IN (SELECT a FROM link)
),
total AS (
  SELECT group_id, count(*) AS group_size, count(ts) AS group_opt_outs, min(ts) AS first_opt_out_ts
  FROM member LEFT JOIN opted USING (patient_id) GROUP BY group_id
)
SELECT patient_id, group_id, group_size, group_opt_outs, ts IS NOT NULL AS has_own_opt_out, first_opt_out_ts
FROM member JOIN total USING (group_id) LEFT JOIN opted USING (patient_id)
WHERE group_opt_outs > 0
