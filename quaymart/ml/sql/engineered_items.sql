-- The mart's rows, the new items and the scenarios, told apart by origin, with all features.
WITH items AS (
    SELECT 'mart' AS origin, * FROM mart_ml_delivery_risk_features
    UNION ALL BY NAME SELECT DISTINCT 'new' AS origin, * FROM new_orders
    UNION ALL BY NAME SELECT 'scenario' AS origin, * RENAME (scenario_id AS order_item_id) FROM scenario_orders
)
SELECT * EXCLUDE (by_mode, scheduled),
       coalesce(market, 'nan') || by_mode AS market_shipping_mode,
       coalesce(order_region, 'nan') || by_mode AS region_shipping_mode,
       coalesce(order_country, 'nan') || by_mode AS country_shipping_mode,
       coalesce(category_name, 'nan') || by_mode AS category_shipping_mode,
       coalesce(product_name, 'nan') || by_mode AS product_shipping_mode,
       coalesce(customer_segment, 'nan') || by_mode AS segment_shipping_mode,
       scheduled || by_mode AS scheduled_shipping_mode,
       coalesce(market, 'nan') || '__' || scheduled AS market_scheduled_days,
       coalesce(order_status, 'nan') || by_mode AS status_shipping_mode,
       sin(2 * pi() * order_month / 12) AS order_month_sin, cos(2 * pi() * order_month / 12) AS order_month_cos,
       sin(2 * pi() * order_day / 31) AS order_day_sin, cos(2 * pi() * order_day / 31) AS order_day_cos,
       sin(2 * pi() * order_day_of_week / 7) AS order_day_of_week_sin,
       cos(2 * pi() * order_day_of_week / 7) AS order_day_of_week_cos,
       ln(1 + if(sales_amount < 0, 0, sales_amount)) AS log_sales_amount,
       ln(1 + if(discount_amount < 0, 0, discount_amount)) AS log_discount_amount,
       ln(1 + if(product_unit_price < 0, 0, product_unit_price)) AS log_product_unit_price,
       sales_amount / nullif(quantity, 0) AS sales_per_item,
       discount_amount / nullif(quantity, 0) AS discount_per_item,
       scheduled AS scheduled_days_cat
FROM (SELECT *, '__' || coalesce(shipping_mode, 'nan') AS by_mode,
             coalesce(days_for_shipment_scheduled::TEXT, 'nan') AS scheduled
      FROM items)
