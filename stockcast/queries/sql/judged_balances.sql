-- The KPI rules, applied to counted and to imputed balances alike.
WITH balances AS (
    SELECT false AS imputed, stock_code, current_balance, observation_date, current_balance AS level
    FROM balance_snapshot
    UNION ALL
    SELECT true, stock_code, current_balance, observation_date, round(current_balance, 6) FROM balance_imputed
), with_demand AS (
    SELECT b.*, coalesce(d.demand, 0) AS corrected_forecast
    FROM balances AS b
    LEFT JOIN corrected_demand AS d ON d.stock_code = b.stock_code AND d.dow = dayofweek(b.observation_date) + 1
)
SELECT imputed, stock_code, country, tier, current_balance, corrected_forecast,
       greatest(5, corrected_forecast) AS oos_threshold,
       round(current_balance, 6) < round(greatest(5, corrected_forecast), 6) AS is_oos,
       CAST(greatest(0, ceil(round(2 * corrected_forecast - current_balance, 6))) AS BIGINT) AS reorder_qty,
       CASE WHEN level >= 80 THEN 'GREEN' WHEN level >= 25 THEN 'AMBER' ELSE 'RED' END AS balance_color,
       wape, observation_date
FROM with_demand
LEFT JOIN latest_country USING (stock_code)
LEFT JOIN product_stats USING (stock_code)
LEFT JOIN forecast_accuracy USING (stock_code)
