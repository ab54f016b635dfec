SELECT run_no,
       (SELECT count(*) FROM ordered_uploads WHERE drop_no = run_no AND is_first) AS new_files,
       (SELECT count(*) FROM ordered_uploads WHERE drop_no = run_no AND NOT is_first) AS ignored_uploads,
       (SELECT count(*) FROM uploaded_rows WHERE drop_no = run_no AND is_first) AS rows_added,
       (SELECT count(*) FROM uploaded_rows WHERE drop_no <= run_no AND is_first) AS table_rows,
       (SELECT CAST(min(invoice_date) AS DATE) FROM uploaded_rows WHERE drop_no = run_no AND is_first) AS oldest_day
FROM (VALUES (1), (2), (3), (4)) AS runs (run_no)
