SELECT patient_id, risk_tier, risk_tier_rank, weighted_priority_score,
       CAST(row_number() OVER (
         ORDER BY risk_tier_rank, isnan(weighted_priority_score), weighted_priority_score DESC NULLS LAST, patient_id
       ) AS BIGINT) AS selected_rank
FROM (@scored@) s
WHERE is_eligible = true
