WITH flags AS (
    SELECT tier, is_oos AS by_count, round(i.current_balance, 6) < round(oos_threshold, 6) AS by_imputation
    FROM oos_kpis JOIN balance_imputed AS i USING (stock_code)
)
SELECT tier, count(*) AS n_products, count(*) FILTER (by_count) AS n_oos_counted,
       count(*) FILTER (by_imputation) AS n_oos_imputed, count(*) FILTER (by_count AND by_imputation) AS n_oos_both,
       avg(CAST(by_count = by_imputation AS INTEGER)) AS agreement
FROM flags
GROUP BY tier
