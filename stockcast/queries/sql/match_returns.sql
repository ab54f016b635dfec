WITH purchases AS (
    SELECT stock_code, customer_id, invoice_date AS sold_at, max(invoice_no) AS sale_invoice_no
    FROM sale_lines
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.invoice_date AS returned_at, sale_invoice_no, sold_at
FROM product_lines AS r
ASOF LEFT JOIN purchases AS p
    ON p.stock_code = r.stock_code AND p.customer_id = r.customer_id AND r.invoice_date >= p.sold_at
WHERE r.quantity < 0 AND r.customer_id IS NOT NULL AND r.invoice_date IS NOT NULL
