SELECT (row_number() OVER (ORDER BY round(total_sales, 4) DESC, product_name))::INT AS position, *,
       total_profit / nullif(total_sales, 0) AS profit_margin
FROM (SELECT product_name, coalesce(sum(COLUMNS(['total_sales', 'total_profit'])), 0)
      FROM mart_sales_profitability
      WHERE order_year_month IS NOT NULL AND product_name IS NOT NULL
      GROUP BY 1)
QUALIFY position <= 15
