-- with: export_outcomes
SELECT export_no
FROM export_lines
WHERE table_name IN (SELECT table_name FROM export_columns)
    AND export_no NOT IN (SELECT export_no FROM export_outcomes WHERE outcome <> 'loaded')
GROUP BY export_no
HAVING count(DISTINCT table_name) = 7
