SELECT stock_code, sum(daily_sales) AS recent_sum FROM aged_history WHERE days_ago <= 2 GROUP BY stock_code
