SELECT model AS object_name, row_count AS source_rows, least(row_count, 100) AS sample_rows, column_count
FROM model_sizes
WHERE model != 'int_order_enriched'
UNION ALL SELECT 'orders_raw', count(*), least(count(*), 100), 52 FROM bronze
