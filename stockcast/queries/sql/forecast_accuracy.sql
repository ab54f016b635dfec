WITH totals AS (
    SELECT stock_code, sum(abs_err) AS sum_abs_err, sum(actual) AS sum_actual, sum(forecast) AS sum_forecast,
           count(*) AS test_days,
           sum(abs_err) / nullif(sum(actual), 0) AS wape,
           if(sum(forecast) > 0, sum(actual) / sum(forecast), 1) AS bias_raw
    FROM holdout_predictions
    GROUP BY stock_code
)
SELECT *, greatest(0.5, least(3, bias_raw)) AS bias_correction FROM totals
