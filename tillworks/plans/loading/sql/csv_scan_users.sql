-- with: export_records
SELECT
    file_id,
    line_no,
    export_no,
    fields IS NULL AS malformed,
    fields[1] AS id,
    fields[2] AS name,
    fields[3] AS email,
    fields[4] AS country_code,
    fields[5] AS created_at
FROM export_records
WHERE table_name = 'users'
