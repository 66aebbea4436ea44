WITH commonest AS (
    SELECT feature, value
    FROM (SELECT market, order_region, order_country, customer_segment, department_name, category_name,
                 product_name, shipping_mode, order_status
          FROM mart_ml_delivery_risk_features)
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
    GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
)
SELECT *
FROM (PIVOT commonest ON feature IN ('market', 'order_region', 'order_country', 'customer_segment',
      'department_name', 'category_name', 'product_name', 'shipping_mode', 'order_status') USING max(value))
POSITIONAL JOIN (
    SELECT round_even(median(quantity), 0)::INT AS quantity,
           median(COLUMNS(['sales_amount', 'discount_amount', 'discount_rate', 'product_unit_price',
                           'profit_ratio'])),
           round_even(median(days_for_shipment_scheduled), 0)::INT AS days_for_shipment_scheduled,
           round_even(median(COLUMNS(['order_month', 'order_day', 'order_day_of_week'])), 0)::BIGINT
    FROM mart_ml_delivery_risk_features
)
