SELECT reading_id, r.stock_code, count(*) AS n_lines, sum(line_revenue) AS revenue, min(invoice_date) AS first_sale_at
FROM (SELECT DISTINCT * FROM usable_readings WHERE current_balance <= 0) AS r
JOIN sale_lines AS s
    ON s.stock_code = r.stock_code AND invoice_date > received_at AND invoice_date <= received_at + INTERVAL 24 HOUR
GROUP BY ALL
