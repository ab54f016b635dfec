WITH checks AS (
    SELECT 'tier_t1' AS check_name, avg(CAST(tier = 'T1' AS INTEGER)) AS share, 0.12e0 AS min_share, 0.32e0 AS max_share
    FROM product_stats
    UNION ALL SELECT 'tier_t2', avg(CAST(tier = 'T2' AS INTEGER)), 0.28, 0.48 FROM product_stats
    UNION ALL SELECT 'tier_t3', avg(CAST(tier = 'T3' AS INTEGER)), 0.3, 0.5 FROM product_stats
    UNION ALL SELECT 'without_trend', avg(CAST(round(trend_factor, 6) = 1 AS INTEGER)), 0, 0.9 FROM forecast_components
    UNION ALL SELECT 'out_of_stock', avg(CAST(is_oos AS INTEGER)), 0.2, 0.3 FROM oos_kpis
)
SELECT *, coalesce(share BETWEEN min_share AND max_share, false) AS is_healthy FROM checks
