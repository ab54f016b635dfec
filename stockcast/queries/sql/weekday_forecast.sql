WITH grid AS (
    SELECT *, unnest(range(1, 8)) AS dow FROM forecast_components
), weekdays AS (
    SELECT stock_code, dayofweek(tbl_dt) + 1 AS dow, quantile_disc(capped_sales, 0.5) AS dow_median
    FROM capped_history
    GROUP BY ALL
)
SELECT stock_code, tier, dow, dow_median, trend_factor, month_factor,
       coalesce(dow_median, overall_median) * trend_factor * coalesce(month_factor, 1) AS forecast
FROM grid LEFT JOIN weekdays USING (stock_code, dow)
