-- By the rank sum of the late items, ties taking their mean rank.
SELECT candidate_id, dataset, sum(actual_late)::BIGINT AS positives, count(*) - positives AS negatives,
       (sum(mean_rank * actual_late) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
      FROM usable_scores
      WINDOW by_score AS (PARTITION BY candidate_id, dataset ORDER BY score))
GROUP BY 1, 2
