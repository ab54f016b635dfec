WITH paired AS (
    SELECT h.stock_code, tbl_dt, daily_sales, observation_date AS counted_on, current_balance,
           sum(daily_sales) OVER (PARTITION BY h.stock_code, observation_date ORDER BY tbl_dt) AS sold_since_count
    FROM daily_history AS h
    ASOF JOIN dedupe_daily_balances AS b ON b.stock_code = h.stock_code AND h.tbl_dt > b.observation_date
    WHERE tbl_dt IS NOT NULL
)
SELECT *, round(sold_since_count, 6) > current_balance AS oversold FROM paired
