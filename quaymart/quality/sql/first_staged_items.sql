SELECT * FROM stg_orders ORDER BY order_item_id LIMIT 10
