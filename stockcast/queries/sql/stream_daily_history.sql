SELECT stock_code, tbl_dt, round(sum(line_revenue), 6) AS daily_sales, count(*) AS n_lines
FROM sale_lines
GROUP BY ALL
