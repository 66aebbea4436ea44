SELECT DISTINCT shipping_key, shipping_mode, delivery_status, order_status FROM keyed_items
