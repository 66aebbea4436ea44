SELECT order_year_month, coalesce(sum(COLUMNS(['total_sales', 'total_profit', 'total_cost'])), 0),
       avg(COLUMNS(['late_delivery_rate', 'avg_shipping_variance']))
FROM mart_executive_summary
WHERE order_year_month IS NOT NULL
GROUP BY 1
