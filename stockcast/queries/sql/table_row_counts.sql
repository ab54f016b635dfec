SELECT 'invoice_lines' AS table_name, count(*) AS n_rows FROM invoice_lines
UNION ALL SELECT 'daily_history', count(*) FROM daily_history
UNION ALL SELECT 'product_stats', count(*) FROM product_stats
UNION ALL SELECT 'weekday_forecast', count(*) FROM weekday_forecast
UNION ALL SELECT 'forecast_accuracy', count(*) FROM forecast_accuracy
UNION ALL SELECT 'balance_snapshot', count(*) FROM balance_snapshot
UNION ALL SELECT 'oos_kpis', count(*) FROM oos_kpis
