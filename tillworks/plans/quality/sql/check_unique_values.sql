-- with: export_values
SELECT
    export_no,
    table_name,
    min(raw) AS unique_value,
    count(*) AS record_count,
    count(DISTINCT raw) AS spellings
FROM export_values
WHERE column_name IN ('email', 'slug')
GROUP BY export_no, table_name, strip_accents(lower(raw))
HAVING count(*) > 1
