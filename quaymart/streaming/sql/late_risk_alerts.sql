SELECT DISTINCT order_item_id, model_id, order_id, shipping_mode, probability
FROM new_order_scores JOIN new_orders USING (order_item_id)
WHERE predicted_late = 1
