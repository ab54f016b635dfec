-- The history with each row's weekday and its distance from the anchor day.
SELECT *, dayofweek(tbl_dt) + 1 AS dow, (SELECT anchor_date FROM anchor_date) - tbl_dt AS days_ago
FROM daily_history
