CASE
    WHEN outcome_score >= 90 THEN 'EXCELLENT'
    WHEN outcome_score >= 75 THEN 'GOOD'
    WHEN outcome_score >= 60 THEN 'FAIR'
    ELSE 'NEEDS_IMPROVEMENT'
END
