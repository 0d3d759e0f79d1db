-- with: sound_exports, stored_counts
WITH exports AS (
    SELECT
        export_no,
        (SELECT max(export_no) FROM sound_exports WHERE export_no <= offered.export_no)
            AS in_force
    FROM (SELECT DISTINCT export_no FROM export_lines) AS offered
),
sizes AS (
    SELECT export_no, table_name, count(*) AS records FROM export_records GROUP BY ALL
)
SELECT
    exports.export_no,
    stored.table_name,
    if(in_force = exports.export_no, 'LOADED', 'REFUSED') AS outcome,
    coalesce(own.records, 0) AS records_read,
    if(in_force IS NULL, stored.row_count, coalesce(held.records, 0)) AS row_count
FROM (
    SELECT *, unnest((SELECT list(table_name) FROM stored_counts)) AS table_name FROM exports
) AS exports
JOIN stored_counts AS stored USING (table_name)
LEFT JOIN sizes AS own ON own.export_no = exports.export_no AND own.table_name = stored.table_name
LEFT JOIN sizes AS held ON held.export_no = in_force AND held.table_name = stored.table_name
