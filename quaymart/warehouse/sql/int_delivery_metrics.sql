SELECT *, days_for_shipping_real - days_for_shipment_scheduled AS shipping_variance,
       if(late_delivery_risk = 1, 1, 0) AS is_late_delivery,
       if(delivery_status = 'Shipping on time', 1, 0) AS is_on_time_delivery,
       if(delivery_status = 'Advance shipping', 1, 0) AS is_advance_shipping,
       if(delivery_status = 'Shipping canceled', 1, 0) AS is_shipping_canceled,
       order_profit_per_order / nullif(sales_per_customer, 0) AS gross_profit_margin,
       sales_per_customer - order_profit_per_order AS total_cost,
       year(order_date) AS order_year, month(order_date) AS order_month, day(order_date) AS order_day,
       dayofweek(order_date) AS order_day_of_week, (order_year_month || '-01')::DATE AS order_month_date
FROM int_order_enriched
