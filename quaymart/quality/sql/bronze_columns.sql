SELECT column_name, (row_number() OVER ())::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
           AS data_type,
       if(column_name IN ('order_id', 'order_item_id', 'order_customer_id', 'product_card_id', 'customer_id',
                          'customer_segment', 'product_name', 'market', 'shipping_mode', 'delivery_status',
                          'late_delivery_risk', 'sales_per_customer', 'order_item_total',
                          'order_date_dateorders', 'shipping_date_dateorders', 'days_for_shipping_real',
                          'days_for_shipment_scheduled'), 'PASS', 'INFO') AS status,
       (SELECT count(*) FROM orders_raw) AS table_rows
FROM (DESCRIBE orders_raw)
