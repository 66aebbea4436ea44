SELECT market, delivery_risk_level, sum(total_orders)::BIGINT AS total_orders
FROM mart_executive_summary
WHERE order_year_month IS NOT NULL AND market IS NOT NULL
GROUP BY ALL
