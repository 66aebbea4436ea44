SELECT candidate_id, bin_no, lower_edge, upper_edge, count(*) AS item_count, avg(actual_late) AS late_rate
FROM binned_scores
GROUP BY ALL
