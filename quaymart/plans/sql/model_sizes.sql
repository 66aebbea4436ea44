SELECT model, if(model ~ '(stg|int)_.*', 'silver', 'gold') AS layer,
       if(layer = 'silver', 'view', 'table') AS stored_as, row_count, column_count
FROM (
    SELECT 'stg_orders' AS model, count(*) AS row_count, 32 AS column_count FROM stg_orders
    UNION ALL SELECT 'stg_customers', count(*), 8 FROM stg_customers
    UNION ALL SELECT 'stg_products', count(*), 11 FROM stg_products
    UNION ALL SELECT 'int_order_enriched', count(*), 50 FROM int_order_enriched
    UNION ALL SELECT 'int_delivery_metrics', count(*), 62 FROM int_delivery_metrics
    UNION ALL SELECT 'dim_date', count(*), 9 FROM dim_date
    UNION ALL SELECT 'dim_customer', count(*), 9 FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), 12 FROM dim_product
    UNION ALL SELECT 'dim_location', count(*), 7 FROM dim_location
    UNION ALL SELECT 'dim_shipping', count(*), 4 FROM dim_shipping
    UNION ALL SELECT 'fct_order_items', count(*), 36 FROM fct_order_items
    UNION ALL SELECT 'mart_supply_chain_kpi', count(*), 13 FROM mart_supply_chain_kpi
    UNION ALL SELECT 'mart_delivery_performance', count(*), 18 FROM mart_delivery_performance
    UNION ALL SELECT 'mart_sales_profitability', count(*), 16 FROM mart_sales_profitability
    UNION ALL SELECT 'mart_ml_delivery_risk_features', count(*), 22 FROM mart_ml_delivery_risk_features
    UNION ALL SELECT 'mart_executive_summary', count(*), 13 FROM mart_executive_summary
)
