SELECT order_item_id, update_id, action, order_id, order_date_dateorders AS order_date_text, market,
       delivery_status, order_status, late_delivery_risk, sales_per_customer
FROM merged_orders
