-- One row per engineered item and feature: a text for a categorical one, else a number or null.
SELECT origin, order_item_id, feature,
       feature ~ 'market.*|.*_(region|country|segment|name|mode|status|cat)' AS is_text,
       if(is_text, coalesce(cell, 'Unknown'), NULL) AS text, if(is_text, NULL, cell::DOUBLE) AS number
FROM (SELECT origin, order_item_id,
             COLUMNS(* EXCLUDE (origin, order_item_id, order_id, target_late_delivery_risk))::TEXT
      FROM engineered_items)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (origin, order_item_id))))
