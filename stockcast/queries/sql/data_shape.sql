SELECT count(*) AS n_rows,
       count(DISTINCT stock_code) AS products,
       min(CAST(invoice_date AS DATE)) AS first_date,
       max(CAST(invoice_date AS DATE)) AS last_date,
       count(DISTINCT CAST(invoice_date AS DATE)) AS distinct_days,
       count(DISTINCT country) AS countries,
       count(*) FILTER (quantity < 0) AS return_lines,
       ((20000 * count(*) FILTER (quantity < 0) + count(*)) // nullif(2 * count(*), 0)) / 10000 AS returns_pct
FROM invoice_lines
