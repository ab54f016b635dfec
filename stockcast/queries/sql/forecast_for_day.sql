SELECT * FROM weekday_forecast WHERE dow = (SELECT dayofweek(anchor_date) + 1 FROM anchor_date)
