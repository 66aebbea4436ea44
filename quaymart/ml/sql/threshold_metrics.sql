-- Every candidate and data set at every threshold.
SELECT candidate_id, dataset, threshold_pct,
       count(*) FILTER (flagged AND actual_late = 1) AS tp, count(*) FILTER (flagged AND actual_late = 0) AS fp,
       count(*) FILTER (NOT flagged AND actual_late = 0) AS tn,
       count(*) FILTER (NOT flagged AND actual_late = 1) AS fn,
       (tp + tn) / count(*) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS precision_late,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_late, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_late
FROM (SELECT *, score >= threshold_pct / 100 AS flagged
      FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM usable_scores))
GROUP BY 1, 2, 3
