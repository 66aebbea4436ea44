-- The rows of the sales mart that each filter keeps.
SELECT filter_id, s.*
FROM selected_market_months k
JOIN mart_sales_profitability s
  ON s.market IS NOT DISTINCT FROM k.market AND s.order_year_month IS NOT DISTINCT FROM k.order_year_month
WHERE chosen_segment IS NULL OR chosen_segment = s.customer_segment
