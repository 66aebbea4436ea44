WITH rates AS (
    SELECT feature, avg(late) AS rate, (SELECT avg(target_late_delivery_risk) FROM order_risk_rollup) AS overall
    FROM (SELECT target_late_delivery_risk AS late,
                 COLUMNS(['customer_segment', 'shipping_mode', 'department_name', 'category_name',
                          'order_month', 'order_day_of_week'])::TEXT
          FROM order_risk_rollup)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE late)))
    GROUP BY feature, value
)
SELECT feature, max(rate - overall) AS risk_gap, avg(rate) AS risk_rate,
       (row_number() OVER (ORDER BY risk_gap DESC, feature))::INT AS position
FROM rates
GROUP BY feature
