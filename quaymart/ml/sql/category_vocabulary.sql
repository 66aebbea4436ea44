SELECT feature, text AS category, count(*) AS row_count, row_count < 20 AS infrequent,
       (dense_rank() OVER (PARTITION BY feature ORDER BY if(infrequent, NULL, text) NULLS LAST) - 1)::INT AS slot
FROM feature_values
WHERE origin = 'mart' AND is_text
GROUP BY feature, text
