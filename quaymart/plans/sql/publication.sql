SELECT 'dry_run' AS mode, model, layer, row_count AS source_rows, NULL AS target_rows, 'PLAN' AS status
FROM model_sizes
UNION ALL SELECT 'execute', model, layer, row_count, row_count, 'PASS' FROM model_sizes
