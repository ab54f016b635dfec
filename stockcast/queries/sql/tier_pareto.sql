WITH tiers AS (
    SELECT tier, count(DISTINCT stock_code) AS n_products, sum(daily_sales) AS total_revenue
    FROM daily_history JOIN product_stats USING (stock_code)
    GROUP BY tier
)
SELECT *, n_products / sum(n_products) OVER () AS pct_products,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS pct_revenue
FROM tiers
