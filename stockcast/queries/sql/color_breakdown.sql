SELECT balance_color, count(stock_code) AS n_products,
       count(stock_code) / nullif(sum(count(stock_code)) OVER (), 0) AS product_share
FROM (VALUES ('GREEN'), ('AMBER'), ('RED')) AS colors (balance_color)
LEFT JOIN oos_kpis USING (balance_color)
GROUP BY balance_color
