SELECT cap_percent, unnest([14, 45, 90]) AS trend_days FROM (VALUES (90), (95), (100)) AS caps (cap_percent)
