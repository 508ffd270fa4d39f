SELECT *, len(violations) = 0 AS is_valid FROM (
  SELECT *, list_filter([
      CASE WHEN intake_batch_id IS NULL THEN 'MISSING_BATCH_ID' END,
      CASE WHEN intake_ts IS NULL THEN 'MISSING_INTAKE_TS' END,
      CASE WHEN patient_id IS NULL THEN 'MISSING_PATIENT_ID' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM patient_intake
)
