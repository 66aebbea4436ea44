-- The numbers that the sketches estimate.
SELECT filter_id, count(order_item_id) AS item_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_key) AS customers
FROM dashboard_filters f
LEFT JOIN keyed_items i
  ON (f.market IS NULL OR f.market = i.market)
 AND (f.shipping_mode IS NULL OR f.shipping_mode = i.shipping_mode)
 AND (f.customer_segment IS NULL OR f.customer_segment = i.customer_segment)
 AND (date_from IS NULL OR date_to IS NULL OR order_month_date BETWEEN date_from AND date_to)
GROUP BY filter_id
