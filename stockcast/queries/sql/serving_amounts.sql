-- The KPI rows with their amounts at two decimals, before any limit applies.
SELECT * REPLACE (
    round(CAST(current_balance AS DECIMAL(38, 6)), 2) AS current_balance,
    round(CAST(corrected_forecast AS DECIMAL(38, 6)), 2) AS corrected_forecast,
    round(CAST(oos_threshold AS DECIMAL(38, 6)), 2) AS oos_threshold,
    round(CAST(wape AS DECIMAL(38, 6)), 2) AS wape
)
FROM oos_kpis
