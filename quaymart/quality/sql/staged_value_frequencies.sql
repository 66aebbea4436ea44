SELECT column_name, value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name
            ORDER BY if(column_name = 'late_delivery_risk', value::INT, -count(*)), value))::INT AS position
FROM (SELECT market, shipping_mode, delivery_status, late_delivery_risk::TEXT AS late_delivery_risk
      FROM stg_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
