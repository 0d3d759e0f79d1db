-- with: loaded_details, stored_counts
SELECT *, if(row_count > 0, 'OK', 'EMPTY') AS status
FROM (
    SELECT
        stage,
        table_name,
        CASE
            WHEN NOT EXISTS (
                FROM sound_exports WHERE export_no = (SELECT max(export_no) FROM export_lines)
            ) THEN row_count
            WHEN table_name = 'product_details' AND stage = 'rerun'
                THEN (SELECT count(*) FROM loaded_details)
            ELSE (SELECT count(*) FROM loaded_records WHERE table_name = stages.table_name)
        END AS row_count
    FROM (SELECT *, unnest(['stopped', 'rerun']) AS stage FROM stored_counts) AS stages
)
