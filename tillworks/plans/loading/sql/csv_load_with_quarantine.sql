-- with: export_outcomes
SELECT
    export_no,
    table_name,
    count(outcome) AS records_read,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'bad_value') AS bad_value,
    count(*) FILTER (outcome = 'repeated_key') AS repeated_key,
    count(*) FILTER (outcome = 'repeated_unique') AS repeated_unique,
    count(*) FILTER (outcome = 'loaded') AS loaded
FROM (SELECT DISTINCT export_no, table_name FROM export_lines)
LEFT JOIN export_outcomes USING (export_no, table_name)
WHERE table_name IN (SELECT table_name FROM export_columns)
GROUP BY export_no, table_name
