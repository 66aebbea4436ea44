SELECT order_year_month, market, total_order_items,
       round(late_delivery_rate * total_order_items)::BIGINT AS late_order_items,
       late_delivery_rate, total_sales, total_profit, delivery_risk_level
FROM mart_executive_summary
