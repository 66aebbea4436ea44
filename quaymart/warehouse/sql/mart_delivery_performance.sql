SELECT order_year_month, market, order_region, order_country, shipping_mode, delivery_status,
       count(DISTINCT order_id) AS order_count, count(*) AS order_item_count,
       count(*) FILTER (late_delivery_risk = 1) AS late_item_count,
       count(*) FILTER (delivery_status = 'Shipping on time') AS on_time_item_count,
       count(*) FILTER (delivery_status = 'Advance shipping') AS advance_shipping_item_count,
       count(*) FILTER (delivery_status = 'Shipping canceled') AS canceled_item_count,
       late_item_count / order_item_count AS late_delivery_rate,
       avg(days_for_shipping_real) AS avg_real_shipping_days,
       avg(days_for_shipment_scheduled) AS avg_scheduled_shipping_days,
       avg(delivery_delay_days) AS avg_shipping_variance,
       sum(sales_per_customer) AS total_sales, sum(order_profit_per_order) AS total_profit
FROM keyed_items
GROUP BY 1, 2, 3, 4, 5, 6
