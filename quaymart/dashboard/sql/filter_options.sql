SELECT filter_name, (row_number() OVER (PARTITION BY filter_name ORDER BY value))::INT AS position, value
FROM (
    SELECT 'market' AS filter_name, market AS value FROM mart_delivery_performance WHERE market IS NOT NULL
    UNION SELECT 'shipping_mode', shipping_mode FROM mart_delivery_performance WHERE shipping_mode IS NOT NULL
    UNION SELECT 'customer_segment', customer_segment FROM mart_sales_profitability
        WHERE customer_segment IS NOT NULL
    UNION SELECT 'date_from', min(order_year_month) || '-01' FROM mart_delivery_performance
    UNION SELECT 'date_to', max(order_year_month) || '-01' FROM mart_delivery_performance
)
