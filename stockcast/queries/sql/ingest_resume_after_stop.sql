SELECT source_file, tbl_dt, count(*) AS n_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ingest_landing_files
GROUP BY ALL
