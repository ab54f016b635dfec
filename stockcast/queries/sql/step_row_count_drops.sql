WITH reports AS (
    SELECT *, TRY_CAST(regexp_extract(exit_message, 'rows=([0-9]+)', 1) AS BIGINT) AS n_rows FROM step_log
), kept AS (
    SELECT *
    FROM reports
    WHERE step_name IS NOT NULL AND n_rows IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, step_name ORDER BY logged_at DESC, n_rows DESC) = 1
), jobs AS (
    SELECT run_id, min(job_name) AS job_name FROM run_log WHERE job_name IS NOT NULL GROUP BY run_id
)
SELECT run_id, step_name, job_name, n_rows,
       lag(run_id) OVER runs AS previous_run_id, lag(n_rows) OVER runs AS previous_rows
FROM kept JOIN jobs USING (run_id)
WINDOW runs AS (PARTITION BY job_name, step_name ORDER BY logged_at, run_id)
QUALIFY 2 * CAST(n_rows AS HUGEINT) < previous_rows
