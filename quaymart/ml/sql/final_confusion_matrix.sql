SELECT 0 AS actual_late, tn AS predicted_0, fp AS predicted_1 FROM final_test_metrics
UNION ALL SELECT 1, fn, tp FROM final_test_metrics
