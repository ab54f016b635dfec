SELECT count(*) AS n_products, count(*) FILTER (is_oos) AS n_oos,
       CAST(((2000 * count(*) FILTER (is_oos) + count(*)) // nullif(2 * count(*), 0)) * 0.001 AS DECIMAL(5, 3))
           AS oos_rate,
       CAST(sum(reorder_qty) AS BIGINT) AS total_reorder_qty
FROM oos_kpis
