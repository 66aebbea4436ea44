SELECT origin, order_item_id, model_id, term, weight,
       if(category IS NULL, coalesce(number, fill_value) / divisor, (text = category)::INT) AS term_value
FROM feature_values
JOIN (SELECT model_id, unnest(terms, recursive := true) FROM saved_models) USING (feature)
