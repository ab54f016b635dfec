SELECT tbl_dt, sum(daily_sales) AS daily_revenue FROM daily_history GROUP BY tbl_dt
