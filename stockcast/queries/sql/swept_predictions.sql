-- The full model's prediction for every held-out row under every pair of settings.
WITH train AS (
    SELECT *, max(tbl_dt) OVER () - tbl_dt AS x, month(tbl_dt) = month(max(tbl_dt) OVER ()) AS in_month
    FROM aged_history
    WHERE days_ago > 6
), products AS (
    SELECT stock_code, list(daily_sales ORDER BY daily_sales) AS amounts,
           CASE WHEN round(avg(daily_sales), 6) >= 30 THEN 'T1'
                WHEN round(avg(daily_sales), 6) >= 8 THEN 'T2'
                ELSE 'T3' END AS tier
    FROM train
    GROUP BY stock_code
), variants AS (
    SELECT *, unnest((SELECT list(s) FROM swept_settings AS s)) AS setting FROM products
), capped AS (
    SELECT stock_code, setting, tier, dow, x, in_month,
           least(daily_sales, amounts[(setting.cap_percent * len(amounts) + 99) // 100]) AS y
    FROM train JOIN variants USING (stock_code)
), models AS (
    SELECT stock_code, setting, tier, quantile_disc(y, 0.5) AS overall,
           quantile_disc(y, 0.5) FILTER (in_month) AS monthly,
           if(count(*) FILTER (x <= setting.trend_days) >= 2,
              regr_intercept(y, x) FILTER (x <= setting.trend_days), NULL) AS projected
    FROM capped
    GROUP BY stock_code, setting, tier
), weekdays AS (
    SELECT stock_code, setting, dow, quantile_disc(y, 0.5) AS typical FROM capped GROUP BY ALL
), tests AS (
    SELECT *, unnest((SELECT list(s) FROM swept_settings AS s)) AS setting FROM holdout_predictions
)
SELECT setting.cap_percent, setting.trend_days, coalesce(tier, 'NEW') AS tier, actual, forecast AS baseline,
       coalesce(typical, overall, 0)
       * greatest(0.5, least(CASE tier WHEN 'T1' THEN 5 WHEN 'T2' THEN 3 ELSE 1.5 END,
                             coalesce(projected / nullif(overall, 0), 1)))
       * coalesce(monthly / nullif(overall, 0), 1) AS predicted
FROM tests LEFT JOIN models USING (stock_code, setting) LEFT JOIN weekdays USING (stock_code, setting, dow)
