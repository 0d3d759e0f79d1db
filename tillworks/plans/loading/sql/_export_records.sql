-- with: export_columns
-- Every record with its fields in table order; fields is null for a malformed record.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS cells
    FROM export_lines
),
bound AS (
    SELECT
        record.*,
        [
            record.cells[len(header.cells) + 1 - list_position(list_reverse(header.cells), wanted)]
            FOR wanted IN layout.names
        ] AS picked
    FROM split AS record
    JOIN (
        SELECT table_name, list(column_name ORDER BY place) AS names
        FROM export_columns
        GROUP BY table_name
    ) AS layout USING (table_name)
    LEFT JOIN split AS header ON header.file_id = record.file_id AND header.line_no = 1
    WHERE record.line_no > 1 AND record.line_text <> ''
)
SELECT
    file_id,
    line_no,
    export_no,
    table_name,
    CASE WHEN list_count(picked) = len(picked) THEN picked END AS fields
FROM bound
