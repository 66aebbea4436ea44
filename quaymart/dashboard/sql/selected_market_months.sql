-- The rows of the executive summary that each filter keeps, with the filter's other choices.
SELECT filter_id, f.shipping_mode AS chosen_mode, f.customer_segment AS chosen_segment, m.*
FROM dashboard_filters f
JOIN mart_executive_summary m
  ON (f.market IS NULL OR f.market = m.market)
 AND (date_from IS NULL OR date_to IS NULL OR (order_year_month || '-01')::DATE BETWEEN date_from AND date_to)
