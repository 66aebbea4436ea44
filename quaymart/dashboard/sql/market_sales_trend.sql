SELECT order_year_month, market, order_month_date AS month_start, coalesce(sum(sales_amount), 0) AS total_sales
FROM keyed_items
WHERE order_year_month IS NOT NULL AND market IS NOT NULL
GROUP BY ALL
