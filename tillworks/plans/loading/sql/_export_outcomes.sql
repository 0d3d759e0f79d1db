-- with: export_values
-- Every record with its typed values as text, and the first check that it fails, if any.
WITH typed AS (
    SELECT
        file_id,
        line_no,
        list(value ORDER BY place) AS typed,
        strip_accents(lower(any_value(value) FILTER (place = 1))) AS key_value,
        strip_accents(lower(any_value(value) FILTER (column_name IN ('email', 'slug')))) AS handle
    FROM export_values
    GROUP BY ALL
),
valued AS (
    SELECT
        *,
        CASE
            WHEN fields IS NULL THEN 'malformed'
            WHEN list_count(typed) < len(typed) THEN 'bad_value'
        END AS value_fault
    FROM export_records
    LEFT JOIN typed USING (file_id, line_no)
),
keyed AS (
    SELECT *, coalesce(value_fault, if(row_number() OVER same > 1, 'repeated_key', NULL)) AS fault
    FROM valued
    WINDOW same AS (
        PARTITION BY export_no, table_name, value_fault, key_value ORDER BY file_id, line_no
    )
)
SELECT
    file_id,
    line_no,
    export_no,
    table_name,
    typed,
    coalesce(
        fault, if(handle IS NOT NULL AND row_number() OVER same > 1, 'repeated_unique', 'loaded')
    ) AS outcome
FROM keyed
WINDOW same AS (PARTITION BY export_no, table_name, fault, handle ORDER BY file_id, line_no)
