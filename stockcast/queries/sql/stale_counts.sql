WITH sold AS (
    SELECT stock_code, counted_on, sum(daily_sales) AS sold_since_count
    FROM balance_snapshot JOIN daily_history USING (stock_code)
    WHERE tbl_dt > counted_on
    GROUP BY ALL
)
SELECT stock_code, counted_on, current_balance, sold_since_count,
       current_balance - sold_since_count AS estimated_balance, oos_threshold
FROM sold JOIN oos_kpis USING (stock_code)
WHERE NOT is_oos AND round(current_balance - sold_since_count, 6) < round(oos_threshold, 6)
