SELECT DISTINCT candidate_id, dense_rank() OVER downwards AS point_no, score,
       sum(1 - actual_late) OVER downwards / nullif(sum(1 - actual_late) OVER whole, 0) AS fpr,
       sum(actual_late) OVER downwards / nullif(sum(actual_late) OVER whole, 0) AS tpr
FROM usable_scores
WHERE dataset = 'test'
WINDOW whole AS (PARTITION BY candidate_id), downwards AS (PARTITION BY candidate_id ORDER BY score DESC)
UNION SELECT candidate_id, 0, NULL, 0, 0 FROM usable_scores WHERE dataset = 'test'
