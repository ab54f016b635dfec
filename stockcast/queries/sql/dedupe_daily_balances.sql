SELECT stock_code, observation_date, reading_id, current_balance,
       count(*) OVER (PARTITION BY stock_code, observation_date) - 1 AS n_dropped
FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY stock_code, observation_date ORDER BY received_at DESC, reading_id DESC) = 1
