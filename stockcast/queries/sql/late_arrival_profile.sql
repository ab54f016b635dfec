WITH lags AS (
    SELECT CAST(CAST(ingested_at AS DATE) - tbl_dt AS INTEGER) AS lag_days, count(*) AS n_lines,
           sum(line_revenue) AS revenue, count(DISTINCT (stock_code, tbl_dt)) AS history_rows
    FROM sale_lines
    WHERE tbl_dt IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY lag_days) / sum(revenue) OVER () AS cum_share FROM lags
