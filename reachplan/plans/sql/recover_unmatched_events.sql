WITH person AS (
  SELECT patient_id, is_eligible, upper(regexp_replace(patient_id, '^\s+|\s+$', '', 'g')) AS plain FROM (@universe@) u
)
SELECT e.event_id, e.event_ts, e.patient_id, e.campaign_id, e.event_type, p.patient_id AS likely_patient_id,
       coalesce(p.is_eligible AND e.event_type IN ('OPT_OUT', 'SCHEDULED'), false) AS changes_eligibility
FROM (@clean@) e
LEFT JOIN person p ON p.plain = upper(regexp_replace(e.patient_id, '^\s+|\s+$', '', 'g'))
  AND p.plain NOT IN (SELECT plain FROM person GROUP BY plain HAVING count(*) > 1)
WHERE e.patient_id NOT IN (SELECT patient_id FROM person)
