WITH modes AS (
    SELECT filter_id, shipping_mode AS name, avg(d.late_delivery_rate) AS measure
    FROM selected_market_months k
    JOIN mart_delivery_performance d
      ON d.market IS NOT DISTINCT FROM k.market AND d.order_year_month IS NOT DISTINCT FROM k.order_year_month
    WHERE chosen_mode IS NULL OR chosen_mode = shipping_mode
    GROUP BY ALL
), rates AS (
    SELECT filter_id, feature, avg(late) AS rate
    FROM selected_orders UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (filter_id, late))))
    GROUP BY filter_id, feature, value
), candidates AS (
    SELECT 'mode' AS kind, * FROM modes
    UNION ALL SELECT 'margin', filter_id, customer_segment,
                     if(sum(total_sales) > 0, coalesce(sum(total_profit), 0) / sum(total_sales), 0)
        FROM selected_sales GROUP BY ALL
    UNION ALL SELECT 'discount', filter_id, customer_segment, avg(avg_discount_rate)
        FROM selected_sales GROUP BY ALL
    UNION ALL SELECT 'revenue', filter_id, market, coalesce(sum(total_sales), 0)
        FROM selected_market_months GROUP BY ALL
    UNION ALL SELECT 'punctual', filter_id, market, -avg(late_delivery_rate)
        FROM selected_market_months GROUP BY ALL
    UNION ALL SELECT 'risk', filter_id, feature, max(rate - overall)
        FROM rates JOIN (SELECT filter_id, avg(late) AS overall FROM selected_orders GROUP BY 1) USING (filter_id)
        GROUP BY ALL
), leaders AS (
    SELECT * FROM candidates WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, filter_id ORDER BY round(measure, 9) DESC NULLS LAST, name) = 1
)
SELECT filter_id, coalesce(max(name) FILTER (kind = 'mode'), 'N/A') AS worst_mode,
       coalesce(max(measure) FILTER (kind = 'mode'), 0) AS worst_mode_rate,
       coalesce(max(name) FILTER (kind = 'margin'), 'N/A') AS top_margin_segment,
       coalesce(max(name) FILTER (kind = 'discount'), 'N/A') AS top_discount_segment,
       coalesce(max(name) FILTER (kind = 'revenue'), 'N/A') AS top_revenue_market,
       coalesce(max(name) FILTER (kind = 'punctual'), 'N/A') AS lowest_late_market,
       coalesce(max(name) FILTER (kind = 'risk'), 'N/A') AS top_risk_driver
FROM dashboard_filters LEFT JOIN leaders USING (filter_id)
GROUP BY filter_id
