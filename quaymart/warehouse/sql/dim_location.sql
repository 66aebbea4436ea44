SELECT DISTINCT location_key, market, order_region, order_country, order_city, order_state, order_zipcode
FROM keyed_items
