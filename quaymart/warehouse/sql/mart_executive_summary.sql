SELECT order_year_month, market, count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
       count(DISTINCT customer_id) AS total_customers, sum(sales_per_customer) AS total_sales,
       sum(order_profit_per_order) AS total_profit,
       sum(sales_per_customer - order_profit_per_order) AS total_cost,
       count(*) FILTER (late_delivery_risk = 1) / count(*) AS late_delivery_rate,
       avg(days_for_shipping_real) AS avg_shipping_days, avg(delivery_delay_days) AS avg_shipping_variance,
       if(late_delivery_rate >= 0.60, 'High delivery risk',
          if(late_delivery_rate >= 0.45, 'Medium delivery risk', 'Low delivery risk')) AS delivery_risk_level,
       if(total_profit < 0, 'Negative profit',
          if(coalesce(total_sales, 0) = 0, 'No sales', 'Normal')) AS business_health_flag
FROM keyed_items
GROUP BY 1, 2
