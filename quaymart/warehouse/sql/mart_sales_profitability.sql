SELECT order_year_month, market, customer_segment, department_name, category_name, product_name,
       count(DISTINCT order_id) AS order_count, count(*) AS order_item_count,
       sum(order_item_quantity)::BIGINT AS total_quantity, sum(sales_per_customer) AS total_sales,
       sum(order_profit_per_order) AS total_profit,
       sum(sales_per_customer - order_profit_per_order) AS total_cost,
       total_profit / nullif(total_sales, 0) AS profit_margin, avg(sales_per_customer) AS avg_sales_per_item,
       avg(order_item_discount_rate) AS avg_discount_rate, avg(order_item_profit_ratio) AS avg_profit_ratio
FROM keyed_items
GROUP BY 1, 2, 3, 4, 5, 6
