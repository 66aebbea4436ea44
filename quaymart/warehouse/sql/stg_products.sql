SELECT product_card_id, product_category_id, trim(product_name, ' ') AS product_name, product_price,
       product_status, category_id, trim(category_name, ' ') AS category_name, department_id,
       trim(department_name, ' ') AS department_name, product_description, product_image
FROM bronze
WHERE product_card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_card_id ORDER BY order_item_id) = 1
