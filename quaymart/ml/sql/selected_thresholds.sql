WITH sweep AS (
    SELECT *, recall_late >= 0.70 AND precision_late >= 0.65 AS is_practical FROM threshold_sweep
), best_f1 AS (
    SELECT DISTINCT ON (candidate_id) * FROM sweep ORDER BY f1_late DESC, recall_late DESC, threshold_pct
), best_accuracy AS (
    SELECT DISTINCT ON (candidate_id) * FROM sweep ORDER BY accuracy DESC, f1_late DESC, threshold_pct
), practical AS (
    SELECT DISTINCT ON (candidate_id) * FROM sweep WHERE is_practical
    ORDER BY accuracy DESC, f1_late DESC, threshold_pct
), picks AS (
    SELECT 'default_0.5' AS threshold_type, * FROM sweep WHERE threshold_pct = 50
    UNION ALL SELECT 'best_accuracy_validation', * FROM best_accuracy
    UNION ALL SELECT 'best_f1_validation', * FROM best_f1
    UNION ALL SELECT 'practical_threshold_validation', * FROM practical
    UNION ALL SELECT 'practical_threshold_validation', * FROM best_f1 ANTI JOIN practical USING (candidate_id)
)
SELECT candidate_id, threshold_type, threshold_pct, accuracy, precision_late, recall_late, f1_late, roc_auc,
       is_practical
FROM picks JOIN roc_areas USING (candidate_id)
WHERE dataset = 'validation'
