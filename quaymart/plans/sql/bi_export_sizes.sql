SELECT export_name, count(*) AS row_count, max(len(cells))::INT AS column_count,
       sum(len(list_filter(cells, lambda cell: coalesce(cell, '') = '')))::BIGINT AS empty_cells
FROM (
    SELECT '01_mart_supply_chain_kpi' AS export_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells
    FROM mart_supply_chain_kpi
    UNION ALL SELECT '02_mart_delivery_performance', [UNPACK(COLUMNS(*)::TEXT)] FROM mart_delivery_performance
    UNION ALL SELECT '03_mart_sales_profitability', [UNPACK(COLUMNS(*)::TEXT)] FROM mart_sales_profitability
    UNION ALL SELECT '04_mart_executive_summary', [UNPACK(COLUMNS(*)::TEXT)] FROM mart_executive_summary
    UNION ALL SELECT '05_fct_order_items', [UNPACK(COLUMNS(*)::TEXT)] FROM fct_order_items
    UNION ALL SELECT '06_dim_date', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_date
    UNION ALL SELECT '07_dim_customer', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_customer
    UNION ALL SELECT '08_dim_product', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_product
    UNION ALL SELECT '09_dim_location', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_location
    UNION ALL SELECT '10_dim_shipping', [UNPACK(COLUMNS(*)::TEXT)] FROM dim_shipping
)
GROUP BY export_name
