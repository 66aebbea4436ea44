SELECT DISTINCT * FROM risk_scores WHERE score IS NOT NULL AND actual_late IN (0, 1)
