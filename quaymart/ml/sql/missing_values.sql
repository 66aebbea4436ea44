SELECT column_name,
       column_name ~ '.+_shipping_mode|.*scheduled_days.*|.*_(sin|cos|per_item)|log_.*' AS engineered, null_count,
       (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS position
FROM (SELECT count(*) - count(COLUMNS(*)) FROM engineered_features)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
