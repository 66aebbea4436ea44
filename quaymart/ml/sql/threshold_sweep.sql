SELECT * EXCLUDE (dataset) FROM threshold_metrics WHERE dataset = 'validation'
