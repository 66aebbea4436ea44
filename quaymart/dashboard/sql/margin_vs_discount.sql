SELECT dimension, value, coalesce(sum(total_sales), 0) AS total_sales,
       if(sum(total_sales) > 0, coalesce(sum(total_profit), 0) / sum(total_sales), 0) AS profit_margin,
       avg(avg_discount_rate) AS avg_discount
FROM mart_sales_profitability UNPIVOT (value FOR dimension IN (customer_segment, category_name))
WHERE order_year_month IS NOT NULL
GROUP BY 1, 2
