SELECT campaign_id, CAST(event_ts AS DATE) AS event_date,
       CAST(count(*) FILTER (WHERE event_type = 'SENT') AS BIGINT) AS sends,
       CAST(count(*) FILTER (WHERE event_type = 'OPT_OUT') AS BIGINT) AS opt_outs,
       CAST(count(*) FILTER (WHERE event_type = 'SCHEDULED') AS BIGINT) AS scheduled
FROM (@clean@) c
GROUP BY campaign_id, CAST(event_ts AS DATE)
