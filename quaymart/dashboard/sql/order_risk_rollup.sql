SELECT order_id, min(order_item_id) AS order_item_id,
       any_value(COLUMNS(['market', 'order_region', 'order_country', 'customer_segment', 'department_name',
                          'category_name', 'shipping_mode', 'order_status']) ORDER BY order_item_id),
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount,
       avg(discount_rate) AS discount_rate,
       any_value(product_unit_price ORDER BY order_item_id) AS product_unit_price,
       avg(profit_ratio) AS profit_ratio, avg(days_for_shipment_scheduled) AS days_for_shipment_scheduled,
       any_value(COLUMNS(['order_month', 'order_day', 'order_day_of_week']) ORDER BY order_item_id),
       max(target_late_delivery_risk) AS target_late_delivery_risk
FROM mart_ml_delivery_risk_features
GROUP BY order_id
