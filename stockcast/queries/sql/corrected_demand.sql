-- Each product's bias-corrected forecast per weekday.
SELECT stock_code, dow, forecast * coalesce(bias_correction, 1) AS demand
FROM weekday_forecast LEFT JOIN forecast_accuracy USING (stock_code)
