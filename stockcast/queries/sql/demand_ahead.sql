-- Each counted product's demand on the 28 days after the anchor.
WITH steps AS (
    SELECT *, CAST(unnest(range(1, 29)) AS INTEGER) AS step FROM balance_snapshot
)
SELECT s.stock_code, current_balance, step, observation_date + step AS plan_date, coalesce(d.demand, 0) AS demand
FROM steps AS s
LEFT JOIN corrected_demand AS d ON d.stock_code = s.stock_code AND d.dow = dayofweek(observation_date + step) + 1
