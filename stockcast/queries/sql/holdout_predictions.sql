WITH medians AS (
    SELECT stock_code, dow, quantile_disc(daily_sales, 0.5) AS predicted
    FROM aged_history
    WHERE days_ago > 6
    GROUP BY ALL
)
SELECT stock_code, tbl_dt, CAST(dow AS INTEGER) AS dow, daily_sales AS actual,
       coalesce(predicted, 0) AS forecast, abs(daily_sales - coalesce(predicted, 0)) AS abs_err
FROM aged_history LEFT JOIN medians USING (stock_code, dow)
WHERE days_ago <= 6
