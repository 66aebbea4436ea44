SELECT business_health_flag, sum(total_orders)::BIGINT AS total_orders,
       sum(total_orders) / nullif(sum(sum(total_orders)) OVER (), 0) AS share
FROM mart_executive_summary
WHERE order_year_month IS NOT NULL
GROUP BY 1
