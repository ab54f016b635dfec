SELECT tier, count(*) AS n_rows, sum(actual) AS sum_actual,
       sum(abs(actual - predicted)) / nullif(sum(actual), 0) AS model_wape,
       sum(abs(actual - baseline)) / nullif(sum(actual), 0) AS baseline_wape
FROM swept_predictions
WHERE cap_percent = 95 AND trend_days = 45
GROUP BY tier
