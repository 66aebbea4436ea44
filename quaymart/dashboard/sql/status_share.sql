SELECT delivery_status, sum(order_count)::BIGINT AS total_orders,
       total_orders / nullif(sum(total_orders) OVER (), 0) AS share
FROM mart_delivery_performance
WHERE order_year_month IS NOT NULL AND delivery_status IS NOT NULL
GROUP BY 1
