WITH worst AS (
    SELECT stock_code, tier, test_days, wape, avg_daily_sales AS avg_daily, sum_actual AS actual,
           sum_forecast AS forecast, bias_correction AS bias_corr
    FROM forecast_accuracy JOIN product_stats USING (stock_code)
    WHERE wape IS NOT NULL AND test_days >= 3
    ORDER BY round(wape, 6) DESC, stock_code
    LIMIT 10
)
SELECT stock_code, tier, test_days,
       CAST(round(CAST(wape AS DECIMAL(38, 6)), 3) AS DOUBLE) AS wape,
       CAST(round(CAST(COLUMNS(* EXCLUDE (stock_code, tier, test_days, wape)) AS DECIMAL(38, 6)), 2) AS DOUBLE)
FROM worst
