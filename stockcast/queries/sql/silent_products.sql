WITH open_days AS (
    SELECT DISTINCT tbl_dt FROM aged_history WHERE days_ago <= 45
), quiet AS (
    SELECT stock_code, max(tbl_dt) AS last_sale_dt, count(*) AS active_days
    FROM aged_history
    WHERE days_ago <= 45
    GROUP BY stock_code
    HAVING min(days_ago) > 2
), pauses AS (
    SELECT *, (SELECT count(*) FROM open_days WHERE tbl_dt > last_sale_dt) AS silent_days FROM quiet
), chances AS (
    SELECT *, pow(1 - active_days / (SELECT count(*) FROM open_days), silent_days) AS silence_chance FROM pauses
)
SELECT *, round(silence_chance, 6) < 0.05 AS is_suspect FROM chances
