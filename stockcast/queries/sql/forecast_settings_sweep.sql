WITH errors AS (
    SELECT cap_percent, trend_days, count(actual) AS n_rows,
           sum(abs(actual - predicted)) / nullif(sum(actual), 0) AS pooled_wape
    FROM swept_settings LEFT JOIN swept_predictions USING (cap_percent, trend_days)
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY round(pooled_wape, 6), cap_percent, trend_days) AS INTEGER) AS rank_no
FROM errors
