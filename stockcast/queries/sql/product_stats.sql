SELECT stock_code,
       avg(daily_sales) AS avg_daily_sales,
       quantile_disc(daily_sales, 0.5) AS median_daily_sales,
       stddev_samp(daily_sales) AS stddev_daily_sales,
       min(tbl_dt) AS first_seen_dt,
       max(tbl_dt) AS last_seen_dt,
       count(*) AS active_days,
       CASE WHEN round(avg(daily_sales), 6) >= 30 THEN 'T1'
            WHEN round(avg(daily_sales), 6) >= 8 THEN 'T2'
            ELSE 'T3' END AS tier
FROM daily_history
GROUP BY stock_code
