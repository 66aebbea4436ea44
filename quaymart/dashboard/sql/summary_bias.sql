SELECT market, total_orders AS shown_orders, total_customers AS shown_customers, late_rate AS shown_late_rate,
       count(DISTINCT order_id) AS true_orders, count(DISTINCT customer_key) AS true_customers,
       avg(is_late_delivery) AS true_late_rate
FROM market_summary JOIN keyed_items USING (market)
WHERE order_year_month IS NOT NULL
GROUP BY ALL
