SELECT step_name, count(*) AS n_records, avg(duration_s) AS avg_duration_s
FROM step_log
WHERE logged_at > (SELECT max(logged_at) FROM step_log) - INTERVAL 168 HOUR
GROUP BY ALL
