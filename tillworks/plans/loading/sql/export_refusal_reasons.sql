-- with: export_outcomes
WITH repeats AS (
    SELECT
        export_no,
        table_name,
        if(place = 1, 'repeated_key', 'repeated_unique') AS reason,
        count(*) AS records,
        min(value) AS spelling,
        min(if(kind = 'text', 0, try_cast(value AS BIGINT))) AS number
    FROM export_values
    WHERE value IS NOT NULL AND (place = 1 OR column_name IN ('email', 'slug'))
    GROUP BY export_no, table_name, reason, strip_accents(lower(value))
    HAVING count(*) > 1
),
absent AS (
    SELECT export_no, unnest((SELECT list(table_name) FROM export_columns)) AS table_name
    FROM (SELECT DISTINCT export_no FROM export_lines)
    EXCEPT
    SELECT export_no, table_name FROM export_lines
)
SELECT
    export_no,
    table_name,
    outcome AS reason,
    count(*) AS records,
    first(format('file {} line {}', file_id, line_no) ORDER BY file_id, line_no) AS example
FROM export_outcomes
WHERE outcome IN ('malformed', 'bad_value')
GROUP BY ALL
UNION ALL
SELECT export_no, table_name, reason, sum(records)::BIGINT, arg_min(spelling, (number, spelling))
FROM repeats
GROUP BY ALL
UNION ALL
SELECT export_no, table_name, 'no_file', 0, NULL FROM absent
