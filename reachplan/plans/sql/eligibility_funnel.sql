SELECT CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count(*) FILTER (WHERE is_eligible = true) AS BIGINT) AS eligible_patients,
       CAST(count(*) FILTER (WHERE consent_sms = false) AS BIGINT) AS ineligible_no_consent,
       CAST(count(*) FILTER (WHERE do_not_contact = true) AS BIGINT) AS ineligible_dnc,
       CAST(count(*) FILTER (WHERE is_valid_phone = false) AS BIGINT) AS ineligible_bad_phone,
       CAST(count(*) FILTER (WHERE has_opted_out = true) AS BIGINT) AS ineligible_opted_out,
       CAST(count(*) FILTER (WHERE already_scheduled = true) AS BIGINT) AS ineligible_already_scheduled
FROM (@universe@) u
