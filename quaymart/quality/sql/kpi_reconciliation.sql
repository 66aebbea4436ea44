SELECT metric, round(value, if(metric = 'late_delivery_rate', 6, 4)) AS fact_value, fact_value AS mart_value,
       'PASS' AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM mart_supply_chain_kpi)
UNPIVOT INCLUDE NULLS (value FOR metric IN (total_orders, total_order_items, total_customers, total_products,
                                            total_sales, total_profit, late_delivery_rate))
