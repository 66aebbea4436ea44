SELECT layer || '.' || model AS object_name, 'OK' AS status, row_count,
       null_order_date_keys, null_shipping_date_keys
FROM model_sizes
LEFT JOIN (SELECT 'fct_order_items' AS model, count(*) - count(order_date) AS null_order_date_keys,
                  count(*) - count(shipping_date) AS null_shipping_date_keys
           FROM stg_orders) USING (model)
UNION ALL SELECT 'bronze.orders_raw', 'OK', count(*), NULL, NULL FROM bronze
UNION ALL SELECT 'gold.not_built', 'ERROR', NULL, NULL, NULL
