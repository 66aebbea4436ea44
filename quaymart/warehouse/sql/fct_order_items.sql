SELECT order_item_id, order_id, order_date_key, shipping_date_key, customer_key, product_key,
       location_key, shipping_key, transaction_type, order_year_month, sales_amount, sales,
       order_item_total, profit_amount, benefit_per_order, total_cost, discount_amount, discount_rate,
       product_unit_price, profit_ratio, quantity, days_for_shipping_real, days_for_shipment_scheduled,
       delivery_delay_days, shipping_variance, late_delivery_risk, COLUMNS('^is_'), gross_profit_margin,
       order_year, order_month, order_day, order_day_of_week, order_month_date
FROM keyed_items
