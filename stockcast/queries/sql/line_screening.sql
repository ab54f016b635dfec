WITH screened AS (
    SELECT *, CASE WHEN coalesce(quantity, 0) = 0 THEN 'no_quantity'
                   WHEN quantity < 0 THEN 'returned'
                   WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price <= 0 THEN 'no_price'
                   WHEN coalesce(trim(stock_code, ' '), '') = '' THEN 'no_product'
                   ELSE 'kept' END AS outcome
    FROM invoice_lines
)
SELECT CAST(invoice_date AS DATE) AS tbl_dt, outcome, count(*) AS n_lines,
       sum(quantity * unit_price) FILTER (outcome = 'kept') AS revenue
FROM screened
GROUP BY ALL
