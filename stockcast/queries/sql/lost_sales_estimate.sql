WITH marked AS (
    SELECT d.stock_code, d.daily_sales, e.start_date IS NOT NULL AS is_out
    FROM zero_filled_demand AS d
    LEFT JOIN stockout_episodes AS e
        ON e.stock_code = d.stock_code AND d.tbl_dt >= e.start_date AND coalesce(d.tbl_dt < e.recovered_date, true)
), totals AS (
    SELECT stock_code, count(*) FILTER (is_out) AS days_out,
           count(*) FILTER (is_out) * avg(daily_sales) AS expected_sales,
           sum(daily_sales) FILTER (is_out) AS actual_sales
    FROM marked
    GROUP BY stock_code
)
SELECT *, if(expected_sales - actual_sales < 1e-6, 0, expected_sales - actual_sales) AS lost_sales
FROM totals
WHERE days_out > 0
