WITH items AS (
    SELECT candidate_id, order_item_id, actual_late, (score >= threshold_pct / 100)::INT AS predicted_late, score,
           bin_no, round(abs(score - threshold_pct / 100), 9) AS distance
    FROM binned_scores JOIN selected_thresholds USING (candidate_id)
    WHERE threshold_type = 'practical_threshold_validation'
), by_outcome AS (
    SELECT DISTINCT ON (candidate_id, step) *,
           list_position(['11', '00', '01', '10'], concat(actual_late, predicted_late)) AS step
    FROM items ORDER BY [-score, score, -score, distance][step], order_item_id
), with_borderline AS (
    SELECT * FROM by_outcome
    UNION ALL (SELECT DISTINCT ON (candidate_id) *, 5
               FROM items ANTI JOIN by_outcome USING (candidate_id, order_item_id) ORDER BY distance, order_item_id)
), with_fallback AS (
    SELECT * FROM with_borderline
    UNION ALL SELECT *, 6 FROM items ANTI JOIN with_borderline USING (candidate_id, order_item_id)
)
SELECT candidate_id,
       (row_number() OVER (PARTITION BY candidate_id ORDER BY step, bin_no, distance, order_item_id))::INT
           AS case_no,
       ['true_positive_high_risk', 'true_negative_high_confidence', 'false_positive_high_risk',
        'false_negative_near_threshold', 'borderline_closest_to_threshold', 'probability_range_fallback'][step]
           AS criterion,
       order_item_id, actual_late, predicted_late, score
FROM with_fallback
QUALIFY case_no <= 5
