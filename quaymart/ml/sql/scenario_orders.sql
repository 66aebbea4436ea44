WITH sorted AS (
    SELECT feature, list(value ORDER BY value) AS xs
    FROM (SELECT COLUMNS('quantity|amount|_rate|price|ratio|scheduled|order_month|order_day')::DOUBLE
          FROM mart_ml_delivery_risk_features)
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
    GROUP BY feature
), overridden AS (
    SELECT scenario_id, feature, (len(xs) - 1) * quantile AS place,
           xs[floor(place)::INT + 1] AS low, xs[ceil(place)::INT + 1] AS high
    FROM (SELECT scenario_id, unnest(overrides, recursive := true) FROM order_scenarios)
    JOIN sorted USING (feature)
), changes AS (
    SELECT scenario_id, map(list(feature), list(low + (high - low) * (place - floor(place)))) AS o
    FROM overridden GROUP BY 1
)
SELECT scenario_id, t.market, t.order_region, t.order_country, t.customer_segment, t.department_name,
       t.category_name, t.product_name, coalesce(s.shipping_mode, t.shipping_mode) AS shipping_mode,
       coalesce(s.order_status, t.order_status) AS order_status,
       if(o['quantity'] IS NULL, t.quantity, greatest(1, round_even(o['quantity'], 0)))::INT AS quantity,
       coalesce(o['sales_amount'], t.sales_amount) AS sales_amount,
       coalesce(o['discount_amount'], t.discount_amount) AS discount_amount,
       coalesce(o['discount_rate'], t.discount_rate) AS discount_rate,
       coalesce(o['product_unit_price'], t.product_unit_price) AS product_unit_price,
       coalesce(o['profit_ratio'], t.profit_ratio) AS profit_ratio,
       coalesce(round_even(o['days_for_shipment_scheduled'], 0), t.days_for_shipment_scheduled)::INT
           AS days_for_shipment_scheduled,
       coalesce(round_even(o['order_month'], 0), t.order_month)::BIGINT AS order_month,
       coalesce(round_even(o['order_day'], 0), t.order_day)::BIGINT AS order_day,
       coalesce(round_even(o['order_day_of_week'], 0), t.order_day_of_week)::BIGINT AS order_day_of_week
FROM (SELECT *, (SELECT typical FROM typical_order typical) AS t FROM order_scenarios) s
LEFT JOIN changes USING (scenario_id)
