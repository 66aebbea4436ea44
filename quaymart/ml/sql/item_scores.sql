-- Every saved model applied to the new items and the scenarios.
WITH RECURSIVE tree_nodes AS (
    SELECT model_id, unnest(nodes, recursive := true) FROM saved_models
), inputs AS (
    SELECT * FROM term_values WHERE origin != 'mart'
), visits AS (
    SELECT origin, order_item_id, model_id, tree_no, node_no
    FROM (SELECT DISTINCT origin, order_item_id, model_id FROM inputs) JOIN tree_nodes USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT origin, order_item_id, model_id, tree_no, if(term_value < split_at, below_no, other_no)
    FROM visits
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN inputs USING (origin, order_item_id, model_id, term)
), parts AS (
    SELECT origin, order_item_id, model_id, weight * term_value AS part FROM inputs
    UNION ALL
    SELECT origin, order_item_id, model_id, leaf_value FROM visits JOIN tree_nodes USING (model_id, tree_no, node_no)
)
SELECT origin, order_item_id, model_id, intercept + sum(part) AS margin, 1 / (1 + exp(-margin)) AS probability,
       (probability >= threshold)::INT AS predicted_late
FROM parts JOIN saved_models USING (model_id)
GROUP BY origin, order_item_id, model_id, intercept, threshold
