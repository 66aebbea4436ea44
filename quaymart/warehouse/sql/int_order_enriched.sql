SELECT o.*, c.*, p.* EXCLUDE (product_card_id)
FROM stg_orders o
LEFT JOIN stg_customers c ON c.customer_id = o.order_customer_id
LEFT JOIN stg_products p ON p.product_card_id = o.product_card_id
