SELECT customer_id AS customer_key, * FROM stg_customers
