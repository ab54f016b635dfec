SELECT run_status, job_name, count(*) AS n_runs
FROM run_log
WHERE logged_at > (SELECT max(logged_at) FROM run_log) - INTERVAL 24 HOUR
GROUP BY ALL
