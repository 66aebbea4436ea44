SELECT order_year_month, avg(avg_real_shipping_days) AS avg_real_days,
       avg(avg_scheduled_shipping_days) AS avg_scheduled_days, avg_real_days - avg_scheduled_days AS gap_days
FROM mart_delivery_performance
WHERE order_year_month IS NOT NULL
GROUP BY 1
