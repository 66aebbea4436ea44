WITH background AS (
    SELECT model_id, term, avg(term_value) AS mean,
           intercept + sum(weight * mean) OVER (PARTITION BY model_id) AS base_value
    FROM term_values JOIN saved_models USING (model_id)
    WHERE origin = 'mart' AND model_family = 'linear'
    GROUP BY model_id, term, weight, intercept
)
SELECT order_item_id, model_id, term, term_value, weight * (term_value - mean) AS contribution, base_value
FROM term_values JOIN background USING (model_id, term)
WHERE origin = 'new'
