-- with: export_values
SELECT export_no, table_name, min(value) AS key_value, count(*) AS record_count
FROM export_values
WHERE place = 1 AND value IS NOT NULL
GROUP BY export_no, table_name, strip_accents(lower(value))
HAVING count(*) > 1
