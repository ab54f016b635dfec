WITH running AS (
    SELECT *, round(sum(demand) OVER (PARTITION BY stock_code ORDER BY step), 6) >= current_balance AS is_gone
    FROM demand_ahead
)
SELECT stock_code, current_balance, sum(demand) AS demand_28d, min(plan_date) FILTER (is_gone) AS runout_date,
       min(step) FILTER (is_gone) AS days_left
FROM running
GROUP BY ALL
