SELECT customer_id, trim(customer_segment, ' ') AS customer_segment,
       trim(customer_city, ' ') AS customer_city, trim(customer_country, ' ') AS customer_country,
       trim(customer_state, ' ') AS customer_state, customer_zipcode,
       latitude AS customer_latitude, longitude AS customer_longitude
FROM bronze
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_item_id) = 1
