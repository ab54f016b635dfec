WITH numbered AS (
    SELECT stock_code, quantity * unit_price AS amount,
           row_number() OVER (
               PARTITION BY invoice_no, raw_code, description, quantity, invoice_date, unit_price, customer_id, country
           ) AS copy_no
    FROM product_lines
    WHERE quantity <> 0 AND unit_price > 0 AND isfinite(unit_price)
), totals AS (
    SELECT stock_code,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS gross,
           coalesce(sum(amount) FILTER (amount > 0 AND copy_no > 1), 0) AS repeated,
           coalesce(sum(-amount) FILTER (amount < 0 AND copy_no = 1), 0) AS returned
    FROM numbered
    GROUP BY stock_code
)
SELECT stock_code, round(gross, 6) AS gross_revenue, round(repeated, 6) AS repeated_revenue,
       round(returned, 6) AS returned_value, round(gross - repeated - returned, 6) AS net_revenue
FROM totals
