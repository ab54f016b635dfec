SELECT DISTINCT reading_id, r.stock_code, observation_date, current_balance,
       greatest(5, coalesce(demand, 0)) AS oos_threshold,
       CAST(greatest(0, ceil(round(2 * coalesce(demand, 0) - current_balance, 6))) AS BIGINT) AS reorder_qty
FROM usable_readings AS r
LEFT JOIN corrected_demand AS d ON d.stock_code = r.stock_code AND d.dow = dayofweek(r.observation_date) + 1
WHERE round(current_balance, 6) < round(greatest(5, coalesce(demand, 0)), 6)
