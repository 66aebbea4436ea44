SELECT target_late_delivery_risk, count(*) AS n, round(n * 100 / sum(n) OVER (), 2) AS percentage
FROM mart_ml_delivery_risk_features
GROUP BY 1
