WITH spans AS (
    SELECT stock_code, min(tbl_dt) AS first_day, max(days_ago) AS age
    FROM aged_history
    WHERE tbl_dt IS NOT NULL
    GROUP BY stock_code
), calendar AS (
    SELECT stock_code, first_day + CAST(unnest(range(age + 1)) AS INTEGER) AS tbl_dt FROM spans
)
SELECT stock_code, tbl_dt, coalesce(h.daily_sales, 0) AS daily_sales,
       avg(coalesce(h.daily_sales, 0)) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       avg(coalesce(h.daily_sales, 0)) OVER (by_day ROWS 27 PRECEDING) AS mean_28d,
       CAST(tbl_dt - max(h.tbl_dt) OVER by_day AS INTEGER) AS days_since_sale
FROM calendar LEFT JOIN daily_history AS h USING (stock_code, tbl_dt)
WINDOW by_day AS (PARTITION BY stock_code ORDER BY tbl_dt)
