WITH ranked AS (
    SELECT * EXCLUDE (precision_late, recall_late),
           (row_number() OVER (PARTITION BY threshold_type
                ORDER BY if(threshold_type = 'best_f1_validation', [f1_late, accuracy], [accuracy, f1_late]) DESC,
                         roc_auc DESC NULLS LAST, candidate_id))::INT AS position
    FROM selected_thresholds
), with_best AS (
    SELECT *, min(position) FILTER (threshold_type LIKE 'practical%' AND is_practical) OVER () AS best FROM ranked
)
SELECT * EXCLUDE (best),
       if(best IS NULL, threshold_type = 'best_f1_validation' AND position = 1,
          threshold_type LIKE 'practical%' AND position = best) AS chosen
FROM with_best
