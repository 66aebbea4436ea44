SELECT order_item_id, v.feature, if(is_text, coalesce(own.slot, shared.slot), 0) AS slot,
       if(is_text, (coalesce(own.slot, shared.slot) IS NOT NULL)::INT, coalesce(number, fill_value) / divisor)
           AS value
FROM feature_values v
LEFT JOIN category_vocabulary own ON own.feature = v.feature AND own.category = v.text
LEFT JOIN (SELECT DISTINCT feature, slot FROM category_vocabulary WHERE infrequent) shared
  ON shared.feature = v.feature
LEFT JOIN numeric_scaling s ON s.feature = v.feature
WHERE origin = 'new'
