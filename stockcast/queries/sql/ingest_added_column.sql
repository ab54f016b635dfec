SELECT CAST(invoice_date AS DATE) AS tbl_dt, if(header_line LIKE '%,SalesChannel', fields[9], NULL) AS sales_channel,
       count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM uploaded_rows
WHERE is_first
GROUP BY ALL
