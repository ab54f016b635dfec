WITH accepted AS (
    SELECT DISTINCT *
    FROM usable_readings
    QUALIFY observation_date = max(observation_date) OVER (PARTITION BY stock_code ORDER BY received_at, reading_id)
)
SELECT reading_id, stock_code, observation_date,
       lag(balance_color) OVER (PARTITION BY stock_code ORDER BY received_at, reading_id) AS old_color,
       balance_color, current_balance
FROM accepted
QUALIFY old_color IS DISTINCT FROM balance_color
