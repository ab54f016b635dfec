SELECT max(tbl_dt) AS anchor_date FROM daily_history
