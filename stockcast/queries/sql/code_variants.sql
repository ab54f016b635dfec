SELECT stock_code, raw_code, count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY stock_code) AS line_share,
       raw_code = stock_code AS is_clean
FROM product_lines
GROUP BY stock_code, raw_code
QUALIFY count(*) OVER (PARTITION BY stock_code) >= 2
