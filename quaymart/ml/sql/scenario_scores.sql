WITH checked AS (
    SELECT scenario_id,
           coalesce((shipping_mode IS NULL
                     OR shipping_mode IN (SELECT shipping_mode FROM mart_ml_delivery_risk_features))
                AND (order_status IS NULL
                     OR order_status IN (SELECT order_status FROM mart_ml_delivery_risk_features)), false) AS known
    FROM order_scenarios
)
SELECT scenario_id, model_id, shipping_mode, order_status, quantity, sales_amount,
       if(known, 'SCORED', 'UNKNOWN_CATEGORY') AS status,
       if(known, probability, NULL) AS probability, if(known, predicted_late, NULL) AS predicted_late
FROM scenario_orders
JOIN checked USING (scenario_id)
JOIN item_scores ON origin = 'scenario' AND order_item_id = scenario_id
