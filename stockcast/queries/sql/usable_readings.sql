SELECT * REPLACE (upper(trim(stock_code, ' ')) AS stock_code),
       CASE WHEN current_balance >= 80 THEN 'GREEN' WHEN current_balance >= 25 THEN 'AMBER' ELSE 'RED' END
           AS balance_color
FROM stock_counts
WHERE trim(stock_code, ' ') <> '' AND observation_date IS NOT NULL AND isfinite(current_balance)
