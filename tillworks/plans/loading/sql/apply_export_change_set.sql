-- with: sound_exports
WITH exports AS (
    SELECT
        export_no,
        (SELECT max(export_no) FROM sound_exports WHERE export_no < offered.export_no) AS older,
        (SELECT max(export_no) FROM sound_exports WHERE export_no <= offered.export_no) AS newer
    FROM (SELECT DISTINCT export_no FROM export_lines) AS offered
),
records AS (
    SELECT export_no AS held_by, table_name, strip_accents(lower(typed[1])) AS key_value, typed
    FROM export_outcomes
),
compared AS (
    SELECT export_no, table_name, earlier.typed AS was, later.typed AS becomes
    FROM (SELECT * FROM records JOIN exports ON held_by = older) AS earlier
    FULL JOIN (SELECT * FROM records JOIN exports ON held_by = newer) AS later
        USING (export_no, table_name, key_value)
)
SELECT
    export_no,
    table_name,
    if(newer = export_no, 'APPLIED', 'REFUSED') AS outcome,
    count(becomes) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (was <> becomes) AS updated,
    count(was) FILTER (becomes IS NULL) AS deleted,
    count(becomes) AS row_count,
    coalesce(sum(CASE table_name
        WHEN 'categories' THEN length(becomes[3])
        WHEN 'users' THEN length(becomes[2])
        WHEN 'products' THEN becomes[3]::DECIMAL(12, 2)
        WHEN 'order_items' THEN becomes[4]::DECIMAL(20, 0) * becomes[5]::DECIMAL(12, 2)
        ELSE becomes[4]::DECIMAL(12, 2)
    END), 0) AS control_total
FROM (
    SELECT *, unnest((SELECT list(DISTINCT table_name) FROM export_columns)) AS table_name
    FROM exports
)
LEFT JOIN compared USING (export_no, table_name)
GROUP BY ALL
