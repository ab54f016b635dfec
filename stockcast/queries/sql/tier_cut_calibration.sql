WITH levels AS (
    SELECT tier AS old_tier, round(avg_daily_sales, 6) AS level FROM product_stats
), cuts AS (
    SELECT list(level ORDER BY level DESC)[(22 * count(*) + 99) // 100] AS t1,
           list(level ORDER BY level DESC)[(60 * count(*) + 99) // 100] AS t2
    FROM levels
    HAVING count(*) > 0
), tiers AS (
    SELECT unnest(['T1', 'T2', 'T3']) AS tier, unnest([t1, t2, NULL]) AS min_daily FROM cuts
), moved AS (
    SELECT old_tier, CASE WHEN level >= (SELECT t1 FROM cuts) THEN 'T1'
                          WHEN level >= (SELECT t2 FROM cuts) THEN 'T2'
                          ELSE 'T3' END AS tier
    FROM levels
)
SELECT tier, min_daily, count(old_tier) AS n_products, count(*) FILTER (old_tier <> tier) AS n_moved
FROM tiers LEFT JOIN moved USING (tier)
GROUP BY ALL
