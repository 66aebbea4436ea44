WITH checks AS (
    SELECT 'grain' AS check_group, 'stg_orders' AS subject, NULL AS target, count(*) AS observed FROM stg_orders
    UNION ALL SELECT 'grain', 'int_delivery_metrics', NULL, count(*) FROM int_delivery_metrics
    UNION ALL SELECT 'grain', 'mart_ml_delivery_risk_features', NULL, count(*) FROM mart_ml_delivery_risk_features
    UNION ALL SELECT 'dimension_key', 'dim_customer', count(*), count(DISTINCT customer_key) FROM dim_customer
    UNION ALL SELECT 'dimension_key', 'dim_product', count(*), count(DISTINCT product_key) FROM dim_product
    UNION ALL SELECT 'dimension_key', 'dim_location', count(*), count(DISTINCT location_key) FROM dim_location
    UNION ALL SELECT 'dimension_key', 'dim_shipping', count(*), count(DISTINCT shipping_key) FROM dim_shipping
    UNION ALL SELECT 'dimension_key', 'dim_date', count(*), count(DISTINCT date_key) FROM dim_date
    UNION ALL SELECT 'orphans', 'customer_key', 0, count(*)
        FROM fct_order_items ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'orphans', 'product_key', 0, count(*)
        FROM fct_order_items ANTI JOIN dim_product USING (product_key)
    UNION ALL SELECT 'orphans', 'location_key', 0, count(*)
        FROM fct_order_items ANTI JOIN dim_location USING (location_key)
    UNION ALL SELECT 'orphans', 'shipping_key', 0, count(*)
        FROM fct_order_items ANTI JOIN dim_shipping USING (shipping_key)
    UNION ALL SELECT 'mart_items', 'mart_delivery_performance', NULL, sum(order_item_count)::BIGINT
        FROM mart_delivery_performance
    UNION ALL SELECT 'mart_items', 'mart_sales_profitability', NULL, sum(order_item_count)::BIGINT
        FROM mart_sales_profitability
    UNION ALL SELECT 'mart_items', 'mart_executive_summary', NULL, sum(total_order_items)::BIGINT
        FROM mart_executive_summary
)
SELECT *, if(observed = expected, 'PASS', 'CHECK') AS status
FROM (SELECT check_group, subject, coalesce(target, (SELECT count(*) FROM fct_order_items)) AS expected,
             coalesce(observed, 0) AS observed
      FROM checks)
