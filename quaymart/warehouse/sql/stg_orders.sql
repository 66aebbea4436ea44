WITH texts AS (
    SELECT trim(order_date_dateorders, ' ') AS text FROM bronze
    UNION SELECT trim(shipping_date_dateorders, ' ') FROM bronze
), times AS (
    SELECT text, CASE
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?(:\d\d?)?')
            THEN try_strptime(text, ['%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?(:\d\d?(\.\d+)?)?)?')
            THEN try_cast(text AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?[ T][\d:.]+(Z|[+-][\d:]+)')
            THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
    END AS parsed
    FROM texts
)
SELECT order_id, order_item_id, order_customer_id, product_card_id, order_item_cardprod_id,
       o.parsed AS order_date, s.parsed AS shipping_date, strftime(o.parsed, '%Y-%m') AS order_year_month,
       trim(type, ' ') AS transaction_type, trim(market, ' ') AS market,
       trim(order_region, ' ') AS order_region, trim(order_country, ' ') AS order_country,
       trim(order_city, ' ') AS order_city, trim(order_state, ' ') AS order_state, order_zipcode,
       trim(shipping_mode, ' ') AS shipping_mode, trim(delivery_status, ' ') AS delivery_status,
       trim(order_status, ' ') AS order_status,
       late_delivery_risk, days_for_shipping_real, days_for_shipment_scheduled,
       days_for_shipping_real - days_for_shipment_scheduled AS delivery_delay_days,
       sales_per_customer, sales, order_item_total, benefit_per_order, order_profit_per_order,
       order_item_discount, order_item_discount_rate, order_item_product_price,
       order_item_profit_ratio, order_item_quantity
FROM bronze
LEFT JOIN times o ON o.text = trim(order_date_dateorders, ' ')
LEFT JOIN times s ON s.text = trim(shipping_date_dateorders, ' ')
