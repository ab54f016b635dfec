SELECT *
FROM reorder_pareto
QUALIFY 5 * sum(reorder_qty) OVER (ORDER BY rank_no) >= 4 * sum(reorder_qty) OVER ()
ORDER BY rank_no
LIMIT 1
