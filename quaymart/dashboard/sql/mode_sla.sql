SELECT shipping_mode, sum(order_count)::BIGINT AS total_orders, avg(late_delivery_rate) AS late_rate,
       avg(avg_real_shipping_days) AS avg_real_days, avg(avg_scheduled_shipping_days) AS avg_scheduled_days,
       avg(avg_shipping_variance) AS avg_variance,
       CASE WHEN round(late_rate, 9) > 0.75 THEN 3 WHEN round(late_rate, 9) > 0.55 THEN 2
            WHEN round(late_rate, 9) > 0.40 THEN 1 ELSE 0 END AS severity,
       CASE WHEN severity = 3 THEN 'Nguy hiểm' WHEN round(late_rate, 9) > 0.50 THEN 'Cần cải thiện'
            ELSE 'Ổn định' END AS sla_status,
       (row_number() OVER (ORDER BY round(late_rate, 9) DESC, shipping_mode))::INT AS position
FROM mart_delivery_performance
WHERE order_year_month IS NOT NULL AND shipping_mode IS NOT NULL
GROUP BY 1
