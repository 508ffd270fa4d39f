SELECT *, coalesce(epoch_us(_ingested_at) - epoch_us(event_ts) > 259200000000, false) AS is_late
FROM (@clean@) c
