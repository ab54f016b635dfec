WITH medians AS (
    SELECT stock_code,
           max(sales_cap) AS sales_cap,
           quantile_disc(capped_sales, 0.5) AS overall_median,
           quantile_disc(capped_sales, 0.5)
               FILTER (month(tbl_dt) = (SELECT month(anchor_date) FROM anchor_date)) AS month_median
    FROM capped_history
    GROUP BY stock_code
)
SELECT stock_code, tier, sales_cap, overall_median, month_median,
       greatest(0.5, least(
           CASE tier WHEN 'T1' THEN 5 WHEN 'T2' THEN 3 ELSE 1.5 END,
           coalesce(projected_today / nullif(overall_median, 0), 1)
       )) AS trend_factor,
       if(overall_median > 0, month_median / overall_median, 1) AS month_factor
FROM medians JOIN product_stats USING (stock_code) LEFT JOIN trend_fit USING (stock_code)
