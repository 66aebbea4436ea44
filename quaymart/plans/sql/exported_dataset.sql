SELECT * REPLACE (nullif(customer_segment, '') AS customer_segment, nullif(department_name, '') AS department_name,
                  nullif(category_name, '') AS category_name, nullif(product_name, '') AS product_name)
FROM mart_ml_delivery_risk_features
