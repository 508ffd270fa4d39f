WITH wk AS (
  SELECT campaign_id, week_num,
         count(*) FILTER (WHERE send_status IN ('PLANNED', 'SENT')) AS reserved_rows,
         count(*) FILTER (WHERE send_status = 'SUPPRESSED') AS suppressed_rows,
         count(*) FILTER (WHERE send_status = 'FAILED') AS failed_rows,
         count(*) FILTER (WHERE send_status = 'DISPLACED') AS displaced_rows,
         min(selected_rank) FILTER (WHERE send_status = 'SUPPRESSED') AS first_suppressed,
         min(dispatch_ts) AS first_run
  FROM dispatch_ledger GROUP BY campaign_id, week_num
)
SELECT w.campaign_id, w.week_num,
       CAST(w.reserved_rows AS BIGINT) AS reserved_rows,
       CAST(w.suppressed_rows AS BIGINT) AS suppressed_rows,
       CAST(w.failed_rows AS BIGINT) AS failed_rows,
       CAST(w.displaced_rows AS BIGINT) AS displaced_rows,
       CAST((SELECT count(*) FROM dispatch_ledger d
             WHERE d.campaign_id IS NOT DISTINCT FROM w.campaign_id AND d.week_num IS NOT DISTINCT FROM w.week_num
               AND d.send_status IN ('PLANNED', 'SENT') AND d.selected_rank > w.first_suppressed
               AND d.dispatch_ts > w.first_run) AS BIGINT)
         AS backfilled_rows
FROM wk w
