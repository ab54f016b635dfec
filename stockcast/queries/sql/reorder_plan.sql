WITH RECURSIVE openings AS (
    SELECT stock_code, step, plan_date, current_balance AS opening, demand FROM demand_ahead WHERE step = 1
    UNION ALL
    SELECT d.stock_code, d.step, d.plan_date,
           if(o.opening - o.demand < 1e-6, 0, o.opening - o.demand)
           + greatest(0, ceil(round(2 * o.demand - o.opening, 6))),
           d.demand
    FROM openings AS o JOIN demand_ahead AS d ON d.stock_code = o.stock_code AND d.step = o.step + 1
    WHERE d.step <= 7
)
SELECT stock_code, plan_date, opening AS opening_balance, demand,
       round(opening, 6) < round(greatest(5, demand), 6) AS is_oos,
       CAST(greatest(0, ceil(round(2 * demand - opening, 6))) AS BIGINT) AS reorder_qty
FROM openings
