SELECT *, len(violations) = 0 AS is_valid FROM (
  SELECT *, list_filter([
      CASE WHEN event_id IS NULL THEN 'MISSING_EVENT_ID' END,
      CASE WHEN event_ts IS NULL THEN 'MISSING_EVENT_TS' END,
      CASE WHEN patient_id IS NULL THEN 'MISSING_PATIENT_ID' END,
      CASE WHEN event_type IS NULL THEN 'MISSING_EVENT_TYPE' END,
      CASE WHEN event_type IS NOT NULL AND regexp_replace(event_type, '^\s+|\s+$', '', 'g') = ''
           THEN 'BLANK_EVENT_TYPE' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM outreach_outcomes_raw
)
