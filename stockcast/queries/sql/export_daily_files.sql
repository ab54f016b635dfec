SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity, date_trunc('second', l.invoice_date) AS invoice_date,
       unit_price, nullif(customer_id, '') AS customer_id, nullif(country, '') AS country,
       CAST(l.invoice_date AS DATE) AS sale_date
FROM invoice_lines AS l
WHERE l.invoice_date IS NOT NULL
