SELECT patient_id, risk_tier,
       CASE WHEN isnan(weighted_priority_score) THEN weighted_priority_score
            ELSE CAST(round(CAST(CAST(weighted_priority_score AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
       END AS weighted_priority_score,
       selected_rank
FROM (@queue@) q
