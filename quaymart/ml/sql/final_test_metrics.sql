SELECT candidate_id, threshold_type, threshold_pct, coalesce(COLUMNS('^[tf][pn]$|accuracy|_late'), 0), roc_auc
FROM (SELECT candidate_id, threshold_type, threshold_pct, 'test' AS dataset FROM candidate_ranking WHERE chosen)
LEFT JOIN threshold_metrics USING (candidate_id, dataset, threshold_pct)
LEFT JOIN roc_areas USING (candidate_id, dataset)
