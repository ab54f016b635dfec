SELECT *, quantity * unit_price AS line_revenue
FROM product_lines
WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
