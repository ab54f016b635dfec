SELECT tier, count(*) AS n_products, quantile_cont(trend_factor, 0.5) AS median_trend
FROM forecast_components
GROUP BY tier
