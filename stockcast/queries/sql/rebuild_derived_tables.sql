SELECT table_name, n_rows AS rows_built, n_rows AS rows_after_dry_run,
       if(table_name = 'invoice_lines', n_rows, NULL) AS rows_after_reset, n_rows AS rows_rebuilt
FROM table_row_counts
