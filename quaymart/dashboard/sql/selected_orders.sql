-- The orders made of the feature mart's items that each filter keeps.
SELECT filter_id, max(target_late_delivery_risk) AS late,
       any_value(COLUMNS(['customer_segment', 'shipping_mode', 'department_name', 'category_name',
                          'order_month', 'order_day_of_week']) ORDER BY order_item_id)::TEXT
FROM (SELECT filter_id, m.*
      FROM dashboard_filters f
      JOIN mart_ml_delivery_risk_features m
        ON (f.market IS NULL OR f.market = m.market)
       AND (f.shipping_mode IS NULL OR f.shipping_mode = m.shipping_mode)
       AND (f.customer_segment IS NULL OR f.customer_segment = m.customer_segment))
GROUP BY filter_id, order_id
