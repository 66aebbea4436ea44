SELECT count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_card_id) AS total_products,
       sum(sales_per_customer) AS total_sales, sum(order_profit_per_order) AS total_profit,
       sum(sales_per_customer - order_profit_per_order) AS total_cost,
       total_profit / nullif(total_sales, 0) AS profit_margin,
       count(*) FILTER (late_delivery_risk = 1) AS late_order_items,
       late_order_items / nullif(total_order_items, 0) AS late_delivery_rate,
       avg(days_for_shipping_real) AS avg_shipping_days_real,
       avg(days_for_shipment_scheduled) AS avg_shipping_days_scheduled,
       avg(delivery_delay_days) AS avg_shipping_variance
FROM int_order_enriched
