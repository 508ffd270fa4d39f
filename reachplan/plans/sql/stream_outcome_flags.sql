SELECT patient_id, bool_or(event_type = 'OPT_OUT') AS has_opted_out,
       bool_or(event_type = 'SCHEDULED') AS already_scheduled,
       CAST(count(DISTINCT event_id) AS BIGINT) AS event_count, max(event_ts) AS last_event_ts
FROM (@clean@) c
GROUP BY patient_id
