CASE WHEN readmission_rate_pct >= 20 THEN 'HIGH' WHEN readmission_rate_pct >= 10 THEN 'MEDIUM' ELSE 'LOW' END
