WITH categories AS (
    SELECT department_name, category_name, sum(total_sales) AS total_sales
    FROM mart_sales_profitability
    WHERE order_year_month IS NOT NULL AND department_name IS NOT NULL AND category_name IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(total_sales) > 0
)
SELECT 'category' AS level, * FROM categories
UNION ALL SELECT 'department', department_name, NULL, sum(total_sales) FROM categories GROUP BY 2
