SELECT campaign_id, CAST(event_ts AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE event_type = 'SENT') AS BIGINT) AS sends,
       CAST(count(*) FILTER (WHERE event_type = 'OPT_OUT') AS BIGINT) AS opt_outs,
       CAST(count(*) FILTER (WHERE event_type = 'SCHEDULED') AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE event_type = 'RESCHEDULED') AS BIGINT) AS rescheduled,
       CAST(count(*) FILTER (WHERE event_type = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS distinct_patients,
       CASE WHEN count(*) FILTER (WHERE event_type = 'SENT') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE event_type = 'SCHEDULED') AS DOUBLE)
                 / CAST(count(*) FILTER (WHERE event_type = 'SENT') AS DOUBLE) END AS booking_rate
FROM (@clean@) c
GROUP BY campaign_id, CAST(event_ts AS DATE)
