WITH floors AS (
    SELECT current_balance, corrected_forecast, unnest([0, 5, 10]) AS floor_amount FROM oos_kpis
), thresholds AS (
    SELECT *, unnest([1, 2, 3]) AS threshold_days FROM floors
), policies AS (
    SELECT *, unnest([2, 4, 7]) AS topup_days FROM thresholds
), outcomes AS (
    SELECT *, round(greatest(floor_amount, threshold_days * corrected_forecast), 6) AS threshold,
           CAST(greatest(0, ceil(round(topup_days * corrected_forecast - current_balance, 6))) AS BIGINT) AS amount
    FROM policies
)
SELECT floor_amount, threshold_days, topup_days, count(*) AS n_products,
       count(*) FILTER (round(current_balance, 6) < threshold) AS n_oos,
       count(*) FILTER (amount > 0) AS n_reorders, CAST(sum(amount) AS BIGINT) AS total_reorder_qty
FROM outcomes
GROUP BY ALL
