SELECT stock_code, reorder_qty, row_number() OVER largest_first AS rank_no,
       sum(reorder_qty) OVER largest_first / sum(reorder_qty) OVER () AS cum_share,
       row_number() OVER largest_first / count(*) OVER () AS pct_products
FROM oos_kpis
WHERE reorder_qty > 0
WINDOW largest_first AS (ORDER BY reorder_qty DESC, stock_code)
