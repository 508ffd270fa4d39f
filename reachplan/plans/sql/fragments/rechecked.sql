SELECT d.dispatch_id, d.campaign_id, d.week_num, d.dispatch_ts, d.patient_id, d.risk_tier,
       d.weighted_priority_score, d.selected_rank,
       CASE WHEN chk AND u.is_eligible IS NOT TRUE THEN 'SUPPRESSED' ELSE d.send_status END AS send_status,
       CASE WHEN chk AND u.is_eligible IS NOT TRUE THEN
         CASE WHEN u.patient_id IS NULL THEN 'NOT_IN_UNIVERSE'
              WHEN u.has_opted_out THEN 'OPT_OUT'
              WHEN u.already_scheduled THEN 'SCHEDULED'
              WHEN u.do_not_contact IS NOT FALSE THEN 'DO_NOT_CONTACT'
              WHEN u.consent_sms IS NOT TRUE THEN 'NO_CONSENT'
              WHEN u.is_valid_phone IS NOT TRUE THEN 'INVALID_PHONE'
              WHEN u.risk_tier IS NULL OR u.risk_tier NOT IN ('VIP', 'HIGH') THEN 'TIER'
              ELSE 'NOT_ELIGIBLE' END
         ELSE d.suppression_reason END AS suppression_reason
FROM (
  SELECT *, coalesce(campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3 AND send_status = 'PLANNED', false) AS chk
  FROM dispatch_ledger
) d
LEFT JOIN (@universe@) u ON u.patient_id = d.patient_id AND d.chk
