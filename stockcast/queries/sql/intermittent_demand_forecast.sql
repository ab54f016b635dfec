-- The smoothing in closed form: every later element discounts an earlier one by 0.9.
WITH numbered AS (
    SELECT stock_code, daily_sales, tbl_dt - lag(tbl_dt) OVER by_day AS gap, row_number() OVER by_day AS step,
           pow(0.9, count(*) OVER (PARTITION BY stock_code) - row_number() OVER by_day) AS discount
    FROM daily_history
    WHERE tbl_dt IS NOT NULL
    WINDOW by_day AS (PARTITION BY stock_code ORDER BY tbl_dt)
), smoothed AS (
    SELECT stock_code, count(*) AS active_days,
           sum(daily_sales * discount * if(step = 1, 1, 0.1)) AS smoothed_size,
           sum(gap * discount * if(step = 2, 1, 0.1)) AS smoothed_gap
    FROM numbered
    GROUP BY stock_code
    HAVING count(*) >= 2
)
SELECT *, smoothed_size / smoothed_gap AS daily_forecast FROM smoothed
