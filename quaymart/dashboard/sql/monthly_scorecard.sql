SELECT *, total_profit / nullif(total_sales, 0) AS profit_margin,
       if(round(late_rate, 9) > 0.58, 'Rủi ro', if(round(late_rate, 9) > 0.50, 'Cần theo dõi', 'Ổn định')) AS status
FROM (SELECT order_year_month, (row_number() OVER (ORDER BY order_year_month DESC))::INT AS position,
             sum(COLUMNS(['total_orders', 'total_customers']))::BIGINT,
             coalesce(sum(COLUMNS(['total_sales', 'total_profit'])), 0),
             avg(late_delivery_rate) AS late_rate, avg(avg_shipping_variance) AS avg_shipping_variance
      FROM mart_executive_summary
      WHERE order_year_month IS NOT NULL
      GROUP BY 1)
WHERE position <= 24
