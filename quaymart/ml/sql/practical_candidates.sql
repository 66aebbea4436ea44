SELECT (row_number() OVER (ORDER BY accuracy DESC, f1_late DESC, roc_auc DESC, candidate_id, threshold_type))::INT
           AS position, * EXCLUDE (is_practical)
FROM selected_thresholds
WHERE is_practical
