SELECT 'dash_filter_options' AS panel, count(*) AS row_count, 3 AS column_count FROM filter_options
UNION ALL SELECT 'dash_kpi_cards', count(*), 3 FROM kpi_cards
UNION ALL SELECT 'dash_late_trend', count(*), 4 FROM late_trend
UNION ALL SELECT 'dash_mode_sla', count(*), 9 FROM mode_sla
UNION ALL SELECT 'dash_status_share', count(*), 3 FROM status_share
UNION ALL SELECT 'dash_market_mode_heatmap', count(*), 5 FROM market_mode_heatmap
UNION ALL SELECT 'dash_shipping_gap', count(*), 4 FROM shipping_gap
UNION ALL SELECT 'dash_action_priorities', count(*), 7 FROM action_priorities
UNION ALL SELECT 'dash_order_risk_bands', count(*), 6 FROM order_risk_bands
UNION ALL SELECT 'dash_risk_drivers', count(*), 4 FROM risk_drivers
UNION ALL SELECT 'dash_market_sales_trend', count(*), 4 FROM market_sales_trend
UNION ALL SELECT 'dash_margin_vs_discount', count(*), 5 FROM margin_vs_discount
UNION ALL SELECT 'dash_category_tree', count(*), 4 FROM category_tree
UNION ALL SELECT 'dash_top_products', count(*), 5 FROM top_products
UNION ALL SELECT 'dash_market_summary', count(*), 10 FROM market_summary
UNION ALL SELECT 'dash_market_risk_orders', count(*), 3 FROM market_risk_orders
UNION ALL SELECT 'dash_monthly_financials', count(*), 6 FROM monthly_financials
UNION ALL SELECT 'dash_health_flags', count(*), 3 FROM health_flags
UNION ALL SELECT 'dash_monthly_scorecard', count(*), 10 FROM monthly_scorecard
