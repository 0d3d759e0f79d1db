-- with: export_values
SELECT export_no, table_name, column_name, count(*) AS checked, count(*) - count(value) AS invalid
FROM export_values
GROUP BY ALL
