WITH lots AS (
    SELECT DISTINCT delivery_id, upper(trim(stock_code, ' ')) AS code, CAST(ordered_at AS DATE) AS ordered,
           CAST(delivered_at AS DATE) AS delivered, amount
    FROM deliveries WHERE isfinite(amount) AND amount > 0
), positions AS (
    SELECT stock_code, observation_date,
           (SELECT CAST(coalesce(quantile_disc(delivered - ordered, 0.5), 0) AS INTEGER) FROM lots
            WHERE code = b.stock_code AND delivered BETWEEN ordered AND b.observation_date) AS lead_days,
           (SELECT coalesce(sum(amount), 0) FROM lots
            WHERE code = b.stock_code AND ordered <= b.observation_date
              AND coalesce(delivered > b.observation_date, true)) AS on_order,
           greatest(0, round(current_balance
               + (SELECT coalesce(sum(amount), 0) FROM lots
                  WHERE code = b.stock_code AND delivered > b.counted_on AND delivered <= b.observation_date)
               - (SELECT coalesce(sum(daily_sales), 0) FROM daily_history AS h
                  WHERE h.stock_code = b.stock_code AND tbl_dt > b.counted_on), 6)) AS on_hand
    FROM balance_snapshot AS b
), covered AS (
    SELECT s.stock_code, lead_days, on_hand, on_order, coalesce(sum(d.demand), 0) AS demand
    FROM (SELECT *, CAST(unnest(range(1, lead_days + 3)) AS INTEGER) AS step FROM positions) AS s
    LEFT JOIN corrected_demand AS d ON d.stock_code = s.stock_code AND d.dow = dayofweek(observation_date + step) + 1
    GROUP BY ALL
)
SELECT *, CAST(ceil(greatest(0, round(demand - on_hand - on_order, 6))) AS BIGINT) AS order_qty FROM covered
