SELECT CAST(dow AS INTEGER) AS dow, strftime(tbl_dt, '%a') AS day_name, sum(daily_sales) AS total_revenue
FROM aged_history
WHERE tbl_dt IS NOT NULL
GROUP BY ALL
