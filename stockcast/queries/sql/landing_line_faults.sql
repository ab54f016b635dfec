WITH checked AS (
    SELECT line_id, file_name,
           CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'bad_quoting'
                WHEN len(fields) < len(string_split(header_line, ',')) THEN 'too_few_fields'
                WHEN len(fields) > len(string_split(header_line, ',')) THEN 'too_many_fields'
                WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
                WHEN fields[5] IS NOT NULL AND invoice_date IS NULL THEN 'bad_date'
                WHEN fields[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price' END AS fault,
           line_text
    FROM uploaded_rows
)
SELECT * FROM checked WHERE fault IS NOT NULL
