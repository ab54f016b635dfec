WITH figures AS (
    SELECT tier, count(*) AS n_products,
           quantile_disc(wape, 0.5) AS median_wape,
           sum(sum_abs_err) / sum(sum_actual) AS pooled_wape,
           avg(CAST(round(wape, 6) < 0.5 AS INTEGER)) AS share_under_50pct
    FROM forecast_accuracy JOIN product_stats USING (stock_code)
    WHERE wape IS NOT NULL
    GROUP BY tier
)
SELECT tier, n_products, CAST(round(CAST(COLUMNS(* EXCLUDE (tier, n_products)) AS DECIMAL(38, 6)), 3) AS DOUBLE)
FROM figures
