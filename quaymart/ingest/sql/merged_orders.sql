SELECT *, CASE WHEN update_id IS NULL THEN 'kept'
               WHEN order_item_id IN (SELECT order_item_id FROM orders_raw) THEN 'updated'
               ELSE 'inserted' END AS action
FROM (SELECT * FROM orders_raw UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
