WITH RECURSIVE weeks AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY week_end) AS step FROM walk_forward_backtest
), biases AS (
    SELECT DISTINCT stock_code, CAST(0 AS BIGINT) AS step, 1e0 AS bias_before, 1e0 AS bias_after FROM weeks
    UNION ALL
    SELECT w.stock_code, w.step, b.bias_after,
           if(w.sum_forecast > 0, greatest(0.5, least(3, (b.bias_after + w.sum_actual / w.sum_forecast) / 2)),
              b.bias_after)
    FROM biases AS b JOIN weeks AS w ON w.stock_code = b.stock_code AND w.step = b.step + 1
)
SELECT stock_code, week_end, bias_before, bias_after, sum_forecast * bias_before AS corrected_forecast
FROM weeks JOIN biases USING (stock_code, step)
