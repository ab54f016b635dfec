WITH caps AS (
    SELECT stock_code, list(daily_sales ORDER BY daily_sales)[(95 * count(*) + 99) // 100] AS sales_cap
    FROM daily_history
    GROUP BY stock_code
)
SELECT stock_code, tbl_dt, daily_sales, sales_cap, least(daily_sales, sales_cap) AS capped_sales
FROM daily_history JOIN caps USING (stock_code)
