WITH points AS (
    SELECT stock_code, capped_sales AS y, (SELECT anchor_date FROM anchor_date) - tbl_dt AS x FROM capped_history
), fits AS (
    SELECT stock_code, count(*) AS n_days, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM points
    WHERE x <= 45
    GROUP BY stock_code
    HAVING count(*) >= 2
)
SELECT stock_code, n_days, if(abs(b) < 1e-7, 0, b) AS slope, if(abs(a) < 1e-7, 0, a) AS projected_today
FROM fits
