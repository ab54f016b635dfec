WITH loads AS (
    SELECT ['loaded', 'dry_run'] AS phases, count(*) AS n, sum(quantity) AS units FROM uploaded_rows WHERE is_first
    UNION ALL
    SELECT ['reloaded'], count(*), sum(quantity) FROM uploaded_rows WHERE is_last
)
SELECT unnest(phases) AS phase, (SELECT count(DISTINCT file_name) FROM landing_uploads) AS landing_files,
       n AS table_rows, CAST(units AS BIGINT) AS total_quantity
FROM loads
UNION ALL
SELECT 'reset', 0, NULL, NULL
