SELECT DISTINCT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_day, year(d) AS year, month(d) AS month,
       day(d) AS day, quarter(d) AS quarter, dayofweek(d) AS day_of_week,
       strftime(d, '%Y-%m') AS year_month, monthname(d) AS month_name
FROM (SELECT unnest([order_date, shipping_date])::DATE AS d FROM stg_orders)
WHERE d IS NOT NULL
