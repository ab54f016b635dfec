SELECT stock_code, reading_id, observation_date, current_balance, balance_color
FROM usable_readings
QUALIFY row_number() OVER (
    PARTITION BY stock_code ORDER BY observation_date DESC, received_at DESC, reading_id DESC
) = 1
