SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS sales_share,
       if(total_sales > 0, total_profit / total_sales, 0) AS profit_margin,
       if(round(late_rate, 9) > 0.58, 'Cao', if(round(late_rate, 9) > 0.50, 'TB', 'Tốt')) AS sla_status
FROM (SELECT market, sum(COLUMNS(['total_orders', 'total_customers']))::BIGINT,
             coalesce(sum(COLUMNS(['total_sales', 'total_profit'])), 0),
             avg(late_delivery_rate) AS late_rate, avg(avg_shipping_variance) AS avg_shipping_variance
      FROM mart_executive_summary
      WHERE order_year_month IS NOT NULL AND market IS NOT NULL
      GROUP BY 1)
