SELECT DISTINCT dispatch_id, campaign_id, week_num, patient_id,
       CAST(json_object('campaign_id', campaign_id, 'patient_id', patient_id,
                        'channel', 'sms', 'message_type', 'reminder') AS VARCHAR) AS payload
FROM dispatch_ledger
WHERE campaign_id = 'FALL26_SMS_REMIND' AND week_num = 3 AND send_status = 'PLANNED'
