SELECT stock_code, country
FROM product_lines
QUALIFY row_number() OVER (
    PARTITION BY stock_code ORDER BY country IS NULL, invoice_date DESC NULLS LAST, country DESC
) = 1
