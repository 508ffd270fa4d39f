SELECT d.dispatch_id, d.campaign_id, d.week_num, d.patient_id, d.send_status, d.selected_rank,
       CAST((SELECT count(*) FROM dispatch_ledger x
             WHERE x.campaign_id = d.campaign_id AND x.week_num <= d.week_num
               AND x.send_status IN ('PLANNED', 'SENT')) AS BIGINT) AS cumulative_capacity_used,
       CAST(c.cumulative_target_count - (SELECT count(*) FROM dispatch_ledger x
             WHERE x.campaign_id = d.campaign_id AND x.week_num <= d.week_num
               AND x.send_status IN ('PLANNED', 'SENT')) AS BIGINT) AS remaining_capacity_after_selection,
       coalesce(d.send_status IN ('PLANNED', 'SENT') AND d.selected_rank > c.weekly_target_count, false)
         AS is_backfill_candidate,
       'tier=' || coalesce(d.risk_tier, 'NULL') || '; score=' ||
         coalesce(CASE WHEN isnan(d.weighted_priority_score) THEN 'NaN'
                       ELSE CAST(d.weighted_priority_score AS VARCHAR) END, 'NULL') AS selection_basis
FROM dispatch_ledger d
LEFT JOIN campaign_weeks c ON c.campaign_id = d.campaign_id AND c.week_num = d.week_num
