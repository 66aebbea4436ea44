SELECT market,
       coalesce(avg(late_delivery_rate) FILTER (shipping_mode = 'First Class'), 0) AS first_class,
       coalesce(avg(late_delivery_rate) FILTER (shipping_mode = 'Same Day'), 0) AS same_day,
       coalesce(avg(late_delivery_rate) FILTER (shipping_mode = 'Second Class'), 0) AS second_class,
       coalesce(avg(late_delivery_rate) FILTER (shipping_mode = 'Standard Class'), 0) AS standard_class
FROM mart_delivery_performance
WHERE order_year_month IS NOT NULL AND market IS NOT NULL AND shipping_mode IS NOT NULL
GROUP BY 1
