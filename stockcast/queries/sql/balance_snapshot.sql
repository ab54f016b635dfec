SELECT stock_code, arg_max(current_balance, counts.observation_date) AS current_balance,
       max(counts.observation_date) AS counted_on, (SELECT anchor_date FROM anchor_date) AS observation_date
FROM dedupe_daily_balances AS counts
WHERE counts.observation_date <= (SELECT anchor_date FROM anchor_date)
GROUP BY stock_code
