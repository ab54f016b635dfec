WITH figures AS (
    SELECT count(wape) AS products_scored,
           count(*) - count(wape) AS products_zero_act,
           quantile_cont(wape, 0.5) AS median_wape,
           sum(sum_abs_err) FILTER (wape IS NOT NULL) / sum(sum_actual) AS pooled_wape,
           quantile_cont(wape, 0.25) AS p25,
           quantile_cont(wape, 0.75) AS p75,
           avg(CAST(round(wape, 6) < 0.5 AS INTEGER)) AS share_under_50pct
    FROM forecast_accuracy
)
SELECT products_scored, products_zero_act,
       CAST(round(CAST(COLUMNS(* EXCLUDE (products_scored, products_zero_act)) AS DECIMAL(38, 6)), 3) AS DOUBLE)
FROM figures
