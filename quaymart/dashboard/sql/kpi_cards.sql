SELECT metric, value, CASE
    WHEN value IS NULL THEN 'N/A'
    WHEN metric IN ('total_sales', 'total_profit', 'total_cost') THEN CASE
        WHEN value >= 1e6 THEN format('${:.2f}M', value / 1e6)
        WHEN value >= 1e3 THEN format('${:.1f}K', value / 1e3)
        ELSE format('${:,}', round(value)::BIGINT) END
    WHEN metric IN ('profit_margin', 'late_delivery_rate') THEN format('{:.1f}%', value * 100)
    WHEN metric LIKE 'avg_shipping_days%' THEN format('{:.2f} ngày', value)
    WHEN metric = 'avg_shipping_variance' THEN format('{:.2f}d', value)
    ELSE format('{:,}', value::BIGINT)
END AS display
FROM (SELECT COLUMNS(*)::DOUBLE FROM mart_supply_chain_kpi)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
