SELECT stock_code, min(tbl_dt) AS first_seen_dt, count(*) AS active_days, 1.1 * avg(daily_sales) AS forecast,
       greatest(5, 1.1 * avg(daily_sales)) AS oos_threshold
FROM aged_history
WHERE tbl_dt IS NOT NULL
GROUP BY stock_code
HAVING max(days_ago) <= 6
