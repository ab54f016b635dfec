WITH counts AS (
    SELECT *, min(observation_date) FILTER (current_balance >= 5)
              OVER (PARTITION BY stock_code ORDER BY observation_date DESC) AS recovered_date
    FROM dedupe_daily_balances
)
SELECT stock_code, min(observation_date) AS start_date, max(observation_date) AS last_low_date, recovered_date,
       count(*) AS n_counts, min(current_balance) AS min_balance
FROM counts
WHERE current_balance < 5
GROUP BY stock_code, recovered_date
