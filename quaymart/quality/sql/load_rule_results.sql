WITH nulls AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(['order_id', 'order_item_id', 'market', 'shipping_mode',
            'delivery_status', 'customer_segment', 'sales_per_customer', 'late_delivery_risk']))
        FROM orders_raw
    ) ON COLUMNS(*) INTO NAME column_name VALUE observed
), observations AS (
    SELECT 'not_null' AS rule, column_name, observed FROM nulls
    UNION ALL SELECT 'exists', column_name, 0 FROM nulls
    UNION ALL SELECT 'unique', 'order_item_id', count(*)
        FROM (SELECT 1 FROM orders_raw QUALIFY count(order_item_id) OVER (PARTITION BY order_item_id) > 1)
    UNION ALL SELECT 'in_set', 'market', count(*) FROM orders_raw
        WHERE market NOT IN ('Africa', 'Europe', 'LATAM', 'Pacific Asia', 'USCA')
    UNION ALL SELECT 'in_set', 'shipping_mode', count(*) FROM orders_raw
        WHERE shipping_mode NOT IN ('First Class', 'Second Class', 'Same Day', 'Standard Class')
    UNION ALL SELECT 'in_set', 'delivery_status', count(*) FROM orders_raw
        WHERE delivery_status NOT IN ('Advance shipping', 'Late delivery', 'Shipping canceled', 'Shipping on time')
    UNION ALL SELECT 'in_set', 'customer_segment', count(*) FROM orders_raw
        WHERE customer_segment NOT IN ('Consumer', 'Corporate', 'Home Office')
    UNION ALL SELECT 'in_set', 'late_delivery_risk', count(*) FROM orders_raw
        WHERE late_delivery_risk NOT IN (0, 1)
    UNION ALL SELECT 'in_range', 'days_for_shipping_real', count(*) FROM orders_raw
        WHERE days_for_shipping_real NOT BETWEEN 0 AND 10
    UNION ALL SELECT 'in_range', 'days_for_shipment_scheduled', count(*) FROM orders_raw
        WHERE days_for_shipment_scheduled NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'in_range', 'sales_per_customer', count(*) FROM orders_raw WHERE sales_per_customer <= 0
    UNION ALL SELECT 'row_count', 'table_level', count(*) FROM orders_raw
)
SELECT *, if(rule = 'row_count', observed BETWEEN 170000 AND 200000, observed = 0) AS success FROM observations
