SELECT feature, category, count(*) AS item_count, min(order_item_id) AS first_item_id
FROM engineered_items
UNPIVOT (category FOR feature IN (market, order_region, order_country, customer_segment, department_name,
                                  category_name, product_name, shipping_mode, order_status))
WHERE origin != 'scenario'
GROUP BY feature, category
HAVING bool_and(origin = 'new')
