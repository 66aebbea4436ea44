SELECT order_item_id, order_id, market, order_region, order_country, customer_segment, department_name,
       category_name, product_name, shipping_mode, order_status, quantity, sales_amount, discount_amount,
       discount_rate, product_unit_price, profit_ratio, days_for_shipment_scheduled, order_month,
       order_day, order_day_of_week, late_delivery_risk AS target_late_delivery_risk
FROM keyed_items
WHERE late_delivery_risk IS NOT NULL
