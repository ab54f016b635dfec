-- The lines that have a product, with its clean code.
SELECT * REPLACE (upper(trim(stock_code, ' ')) AS stock_code),
       stock_code AS raw_code,
       CAST(invoice_date AS DATE) AS tbl_dt
FROM invoice_lines
WHERE trim(stock_code, ' ') <> ''
