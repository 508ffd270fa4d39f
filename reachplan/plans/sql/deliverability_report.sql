SELECT campaign_id, event_type, vendor_status_code, CAST(count(*) AS BIGINT) AS event_count,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY campaign_id) AS DOUBLE) AS share_of_campaign
FROM (@clean@) c
GROUP BY campaign_id, event_type, vendor_status_code
