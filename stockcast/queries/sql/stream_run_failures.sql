SELECT CAST(logged_at AS DATE) AS log_date, job_name, count(*) AS n_ended,
       count(*) FILTER (run_status = 'Failed') AS n_failed,
       count(*) FILTER (run_status = 'Failed') / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM run_log WHERE run_status IN ('Succeeded', 'Failed', 'Cancelled'))
GROUP BY ALL
