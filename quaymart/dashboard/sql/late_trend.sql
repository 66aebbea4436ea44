SELECT order_year_month, market, avg(late_delivery_rate) AS late_rate, round(late_rate, 9) > 0.55 AS above_warning
FROM mart_delivery_performance
WHERE order_year_month IS NOT NULL AND market IS NOT NULL
GROUP BY 1, 2
