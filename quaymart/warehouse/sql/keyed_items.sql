-- Every fact row together with the attributes of its dimensions.
SELECT *, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(shipping_date, '%Y%m%d')::INT AS shipping_date_key,
       customer_id AS customer_key, product_card_id AS product_key,
       dense_rank() OVER (ORDER BY market, order_region, order_country, order_city, order_state,
                                   order_zipcode) AS location_key,
       dense_rank() OVER (ORDER BY shipping_mode, delivery_status, order_status) AS shipping_key,
       sales_per_customer AS sales_amount, order_profit_per_order AS profit_amount,
       order_item_discount AS discount_amount, order_item_discount_rate AS discount_rate,
       order_item_product_price AS product_unit_price, order_item_profit_ratio AS profit_ratio,
       order_item_quantity AS quantity
FROM (
    SELECT * REPLACE (
        nullif(market, '') AS market, nullif(order_region, '') AS order_region,
        nullif(order_country, '') AS order_country, nullif(order_city, '') AS order_city,
        nullif(order_state, '') AS order_state, nullif(shipping_mode, '') AS shipping_mode,
        nullif(delivery_status, '') AS delivery_status, nullif(order_status, '') AS order_status)
    FROM int_delivery_metrics
)
