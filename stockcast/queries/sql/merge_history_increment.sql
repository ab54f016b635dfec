WITH marked AS (
    SELECT *, CAST(ingested_at AS DATE) >= (SELECT CAST(max(ingested_at) AS DATE) - 2 FROM invoice_lines) AS is_new
    FROM sale_lines
)
SELECT stock_code, tbl_dt, round(sum(line_revenue) FILTER (NOT is_new), 6) AS old_sales,
       round(sum(line_revenue), 6) AS daily_sales, count(*) FILTER (is_new) AS new_lines
FROM marked
GROUP BY stock_code, tbl_dt
HAVING bool_or(is_new)
