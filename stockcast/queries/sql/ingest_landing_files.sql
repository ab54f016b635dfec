SELECT fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description, quantity, invoice_date, unit_price,
       fields[7] AS customer_id, fields[8] AS country, CAST(invoice_date AS DATE) AS tbl_dt, file_name AS source_file
FROM uploaded_rows
WHERE is_first
