SELECT update_id, order_item_id, if(failed_columns = '', 'accepted', 'quarantine') AS destination, failed_columns
FROM (
    SELECT DISTINCT update_id, order_item_id, concat_ws(',',
        if(customer_segment IN ('Consumer', 'Corporate', 'Home Office'), NULL, 'customer_segment'),
        if(days_for_shipment_scheduled NOT BETWEEN 0 AND 5, 'days_for_shipment_scheduled', NULL),
        if(days_for_shipping_real NOT BETWEEN 0 AND 10, 'days_for_shipping_real', NULL),
        if(delivery_status IN ('Advance shipping', 'Late delivery', 'Shipping canceled', 'Shipping on time'),
           NULL, 'delivery_status'),
        if(late_delivery_risk IN (0, 1), NULL, 'late_delivery_risk'),
        if(market IN ('Africa', 'Europe', 'LATAM', 'Pacific Asia', 'USCA'), NULL, 'market'),
        if(order_id IS NULL, 'order_id', NULL),
        if(order_item_id IS NULL, 'order_item_id', NULL),
        if(sales_per_customer > 0, NULL, 'sales_per_customer'),
        if(shipping_mode IN ('First Class', 'Second Class', 'Same Day', 'Standard Class'), NULL, 'shipping_mode')
    ) AS failed_columns
    FROM order_updates
)
