SELECT 'data_shape' AS report, count(*) AS n_rows FROM data_shape
UNION ALL SELECT 'daily_revenue', count(*) FROM daily_revenue
UNION ALL SELECT 'tier_pareto', count(*) FROM tier_pareto
UNION ALL SELECT 'weekday_seasonality', count(*) FROM weekday_seasonality
UNION ALL SELECT 'trend_summary', count(*) FROM trend_summary
UNION ALL SELECT 'trend_histogram', count(*) FROM trend_histogram
UNION ALL SELECT 'wape_histogram', count(*) FROM wape_histogram
UNION ALL SELECT 'wape_summary', count(*) FROM wape_summary
UNION ALL SELECT 'wape_by_tier', count(*) FROM wape_by_tier
UNION ALL SELECT 'worst_forecasts', count(*) FROM worst_forecasts
UNION ALL SELECT 'oos_by_country', count(*) FROM oos_by_country
UNION ALL SELECT 'color_breakdown', count(*) FROM color_breakdown
UNION ALL SELECT 'reorder_pareto', count(*) FROM reorder_pareto
UNION ALL SELECT 'reorder_pareto_cutoff', count(*) FROM reorder_pareto_cutoff
