SELECT dimension, value, count(*) AS order_count, sum(target_late_delivery_risk) / count(*) AS risk_rate,
       CASE WHEN risk_rate > 0.70 THEN 'risk-very-high' WHEN risk_rate > 0.55 THEN 'risk-high'
            WHEN risk_rate > 0.40 THEN 'risk-medium' WHEN risk_rate > 0.25 THEN 'risk-watch'
            ELSE 'risk-low' END AS risk_band,
       (row_number() OVER (PARTITION BY dimension ORDER BY risk_rate DESC, value))::INT AS position
FROM order_risk_rollup UNPIVOT (value FOR dimension IN (customer_segment, shipping_mode))
GROUP BY 1, 2
