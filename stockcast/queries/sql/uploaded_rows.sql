-- Every non-blank line of every upload, cut into fields, with the three typed ones read.
WITH cut AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM landing_lines JOIN ordered_uploads USING (upload_id)
    WHERE trim(line_text, ' ') <> ''
)
SELECT *,
       if(regexp_full_match(fields[4], '[+-]?\d+'), TRY_CAST(fields[4] AS INTEGER), NULL) AS quantity,
       if(regexp_full_match(fields[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
          try_strptime(fields[5], '%Y-%m-%d %H:%M:%S'), NULL) AS invoice_date,
       if(regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)'), TRY_CAST(fields[6] AS DOUBLE), NULL) AS unit_price
FROM cut
