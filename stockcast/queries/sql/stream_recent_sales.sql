WITH windows AS (
    SELECT stock_code, tbl_dt + unnest([0, 1, 2]) AS last_day, line_revenue FROM sale_lines WHERE tbl_dt IS NOT NULL
)
SELECT stock_code, last_day, sum(line_revenue) AS recent_sum, count(*) AS n_lines FROM windows GROUP BY ALL
