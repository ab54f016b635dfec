-- The uploads, marked as the first or last of their name, with the drop in which they land.
SELECT *,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at, upload_id) = 1 AS is_first,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, upload_id DESC) = 1 AS is_last,
       greatest(1, 4 - dense_rank() OVER (ORDER BY CAST(landed_at AS DATE) DESC)) AS drop_no
FROM landing_uploads
