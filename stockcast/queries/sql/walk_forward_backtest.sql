WITH predictions AS (
    SELECT t.stock_code, t.tbl_dt, t.tbl_dt + CAST(t.days_ago % 7 AS INTEGER) AS week_end, t.daily_sales AS actual,
           coalesce(quantile_disc(e.daily_sales, 0.5), 0) AS forecast
    FROM aged_history AS t
    LEFT JOIN aged_history AS e ON e.stock_code = t.stock_code AND e.dow = t.dow AND e.days_ago // 7 > t.days_ago // 7
    WHERE t.days_ago < 56
    GROUP BY ALL
)
SELECT stock_code, week_end, count(*) AS test_days, sum(actual) AS sum_actual, sum(forecast) AS sum_forecast,
       sum(abs(actual - forecast)) AS sum_abs_err, sum(abs(actual - forecast)) / nullif(sum(actual), 0) AS wape
FROM predictions
GROUP BY ALL
