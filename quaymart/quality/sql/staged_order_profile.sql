WITH numbers AS (
    SELECT count(*) AS total_rows, count(*) - count(DISTINCT order_item_id) AS duplicated_order_item_id,
           count(DISTINCT order_year_month) AS distinct_order_year_month,
           count(*) - count(nullif(COLUMNS('^(order_(item_|customer_)?id|product_card_id|.*_date)$')::TEXT, ''))
               AS 'null_\0',
           count(*) - count(nullif(COLUMNS('^(market|shipping_mode|delivery_status|late_.*)$')::TEXT, ''))
               AS 'null_\0',
           min(COLUMNS('^(days_.*|delivery_delay|sales|order_item_total|quantity)$')) AS 'min_\0',
           max(COLUMNS('^(days_.*|delivery_delay|sales|order_item_total|quantity)$')) AS 'max_\0'
    FROM (SELECT * RENAME (days_for_shipping_real AS days_real, days_for_shipment_scheduled AS days_scheduled,
                           delivery_delay_days AS delivery_delay, order_item_quantity AS quantity)
          FROM stg_orders)
), times AS (
    SELECT min(COLUMNS('.*_date$')) AS 'min_\0', max(COLUMNS('.*_date$')) AS 'max_\0' FROM stg_orders
)
SELECT metric,
       CASE split_part(metric, '_', 1) WHEN 'null' THEN 'null_check' WHEN 'distinct' THEN 'date_range'
            WHEN 'min' THEN 'range_check' WHEN 'max' THEN 'range_check' ELSE 'row_count_unique' END AS check_group,
       number_value, NULL AS time_value,
       CASE WHEN check_group LIKE '%range%' THEN 'INFO'
            WHEN metric = 'total_rows' OR number_value = 0 THEN 'PASS' ELSE 'CHECK' END AS status
FROM numbers UNPIVOT INCLUDE NULLS (number_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT metric, 'date_range', NULL, time_value, 'INFO'
FROM times UNPIVOT INCLUDE NULLS (time_value FOR metric IN (COLUMNS(*)))
