WITH RECURSIVE cells AS (
    SELECT stock_code, tbl_dt, capped_sales FROM capped_history WHERE tbl_dt IS NOT NULL
), passes AS (
    SELECT 0 AS pass_no, tbl_dt, count(*) AS n_products, 1e0 AS factor FROM cells GROUP BY tbl_dt
    UNION ALL
    SELECT pass_no + 1, tbl_dt, count(*), coalesce(sum(capped_sales) / nullif(sum(level), 0), 0)
    FROM (
        SELECT *, coalesce(sum(capped_sales) OVER product / nullif(sum(factor) OVER product, 0), 0) AS level
        FROM cells JOIN passes USING (tbl_dt)
        WHERE pass_no < 10
        WINDOW product AS (PARTITION BY stock_code)
    )
    GROUP BY pass_no, tbl_dt
)
SELECT tbl_dt, n_products, coalesce(factor / nullif(avg(factor) OVER (), 0), 0) AS day_factor
FROM passes
WHERE pass_no = 10
