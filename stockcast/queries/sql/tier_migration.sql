WITH monthly AS (
    SELECT stock_code, CAST(date_trunc('month', tbl_dt) AS DATE) AS month_start,
           CASE WHEN round(avg(daily_sales), 6) >= 30 THEN 'T1'
                WHEN round(avg(daily_sales), 6) >= 8 THEN 'T2'
                ELSE 'T3' END AS tier
    FROM daily_history
    WHERE tbl_dt IS NOT NULL
    GROUP BY 1, 2
), previous AS (
    SELECT stock_code, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, tier AS old_tier FROM monthly
)
SELECT month_start, coalesce(old_tier, 'NONE') AS from_tier, coalesce(tier, 'NONE') AS to_tier, count(*) AS n_products
FROM monthly FULL JOIN previous USING (stock_code, month_start)
WHERE month_start > (SELECT min(month_start) FROM monthly) AND month_start <= (SELECT max(month_start) FROM monthly)
GROUP BY ALL
