WITH business AS (
    SELECT filter_id, coalesce(sum(COLUMNS(['total_orders', 'total_customers'])), 0)::BIGINT,
           coalesce(sum(COLUMNS(['total_sales', 'total_profit', 'total_cost'])), 0),
           if(sum(total_sales) > 0, coalesce(sum(total_profit), 0) / sum(total_sales), 0) AS profit_margin,
           if(count(total_orders) = 0, 0,
              avg(COLUMNS(['late_delivery_rate', 'avg_shipping_days', 'avg_shipping_variance'])))
    FROM dashboard_filters LEFT JOIN selected_market_months USING (filter_id)
    GROUP BY filter_id
), risk AS (
    SELECT filter_id, count(late) AS ml_orders, coalesce(sum(late), 0)::BIGINT AS ml_risk_count,
           coalesce(avg(late), 0) AS ml_risk_rate
    FROM dashboard_filters LEFT JOIN selected_orders USING (filter_id)
    GROUP BY filter_id
)
SELECT * FROM business JOIN risk USING (filter_id)
