SELECT product_card_id AS product_key, * FROM stg_products
