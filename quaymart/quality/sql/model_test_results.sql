WITH tested AS (
    SELECT 'stg_orders' AS model, 'order_item_id' AS column_name, 'unique' AS test,
           list(order_item_id::TEXT) AS found, []::TEXT[] AS allowed FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_id', NULL, list(order_id), [] FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'late_delivery_risk', 'accepted_values', list(late_delivery_risk), [0, 1]
        FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'market', 'accepted_values', list(market),
        ['Africa', 'Europe', 'LATAM', 'Pacific Asia', 'USCA'] FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'shipping_mode', 'accepted_values', list(shipping_mode),
        ['First Class', 'Second Class', 'Same Day', 'Standard Class'] FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'delivery_status', 'accepted_values', list(delivery_status),
        ['Advance shipping', 'Late delivery', 'Shipping canceled', 'Shipping on time'] FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', list(customer_id), [] FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'customer_segment', 'accepted_values', list(customer_segment),
        ['Consumer', 'Corporate', 'Home Office'] FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_card_id', 'unique', list(product_card_id), [] FROM stg_products
    UNION ALL SELECT 'int_order_enriched', 'order_item_id', 'unique', list(order_item_id), []
        FROM int_order_enriched
    UNION ALL SELECT 'int_delivery_metrics', 'order_item_id', 'unique', list(order_item_id), []
        FROM int_delivery_metrics
    UNION ALL SELECT 'dim_date', 'date_key', 'unique', list(date_key), [] FROM dim_date
    UNION ALL SELECT 'dim_customer', 'customer_key', 'unique', list(customer_key), [] FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_key', 'unique', list(product_key), [] FROM dim_product
    UNION ALL SELECT 'dim_location', 'location_key', 'unique', list(location_key), [] FROM dim_location
    UNION ALL SELECT 'dim_shipping', 'shipping_key', 'unique', list(shipping_key), [] FROM dim_shipping
    UNION ALL SELECT 'fct_order_items', 'order_item_id', 'unique', list(order_item_id), [] FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'order_id', NULL, list(order_id), [] FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'late_delivery_risk', 'accepted_values', list(late_delivery_risk), [0, 1]
        FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'order_date_key', 'relationships', list(order_date_key),
        (SELECT list(date_key) FROM dim_date) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'shipping_date_key', 'relationships', list(shipping_date_key),
        (SELECT list(date_key) FROM dim_date) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'customer_key', 'relationships', list(customer_key),
        (SELECT list(customer_key) FROM dim_customer) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'product_key', 'relationships', list(product_key),
        (SELECT list(product_key) FROM dim_product) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'location_key', 'relationships', list(location_key),
        (SELECT list(location_key) FROM dim_location) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'shipping_key', 'relationships', list(shipping_key),
        (SELECT list(shipping_key) FROM dim_shipping) FROM fct_order_items
    UNION ALL SELECT 'mart_ml_delivery_risk_features', 'order_item_id', 'unique', list(order_item_id), []
        FROM mart_ml_delivery_risk_features
    UNION ALL SELECT 'mart_ml_delivery_risk_features', 'target_late_delivery_risk', 'accepted_values',
        list(target_late_delivery_risk), [0, 1] FROM mart_ml_delivery_risk_features
), counts AS (
    SELECT *, count(*) AS n FROM (SELECT model, column_name, test, unnest(found) AS value FROM tested) GROUP BY ALL
), matched AS (
    SELECT * FROM counts
    LEFT JOIN (SELECT model, column_name, unnest(allowed) AS value, true AS is_allowed FROM tested)
    USING (model, column_name, value)
), failed AS (
    SELECT model, column_name, 'not_null' AS test, sum(if(value IS NULL, n, 0))::BIGINT AS failures
    FROM matched GROUP BY 1, 2
    UNION ALL
    SELECT model, column_name, test, sum(CASE WHEN value IS NULL OR is_allowed THEN 0
                                              WHEN test = 'unique' THEN (n > 1)::INT
                                              WHEN test = 'accepted_values' THEN 1 ELSE n END)::BIGINT
    FROM matched WHERE test IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM failed
