WITH grains AS (
    SELECT 'country_tier' AS grain, country, tier, is_oos, reorder_qty FROM oos_kpis
    UNION ALL SELECT 'country', country, NULL, is_oos, reorder_qty FROM oos_kpis
    UNION ALL SELECT 'tier', NULL, tier, is_oos, reorder_qty FROM oos_kpis
    UNION ALL SELECT 'total', NULL, NULL, is_oos, reorder_qty FROM oos_kpis
)
SELECT grain, country, tier, count(*) AS n_products, count(*) FILTER (is_oos) AS n_oos,
       CAST(sum(reorder_qty) AS BIGINT) AS total_reorder_qty
FROM grains
GROUP BY ALL
