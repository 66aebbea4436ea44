SELECT (row_number() OVER (ORDER BY round(late_rate, 9) DESC, total_sales DESC, market, shipping_mode))::INT
           AS position, *
FROM (SELECT market, shipping_mode, market || ' - ' || shipping_mode AS label,
             avg(late_delivery_rate) AS late_rate, coalesce(sum(total_sales), 0) AS total_sales,
             sum(order_count)::BIGINT AS total_orders
      FROM mart_delivery_performance
      WHERE order_year_month IS NOT NULL AND label IS NOT NULL
      GROUP BY 1, 2)
QUALIFY position <= 8
