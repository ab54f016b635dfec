SELECT * EXCLUDE (raw_code, tbl_dt), tbl_dt FROM sale_lines
