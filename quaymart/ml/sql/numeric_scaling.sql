SELECT feature, count(*) - count(number) AS null_count, fill_value,
       if(count(DISTINCT number) <= 1, 1, stddev_pop(coalesce(number, fill_value))) AS divisor
FROM (SELECT *, coalesce(median(number) OVER (PARTITION BY feature), 0) AS fill_value
      FROM feature_values WHERE origin = 'mart' AND NOT is_text)
GROUP BY feature, fill_value
