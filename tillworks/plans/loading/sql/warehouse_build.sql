-- with: loaded_details
WITH contributions AS (
    SELECT
        table_name,
        CASE table_name
            WHEN 'categories' THEN length(typed[3])
            WHEN 'users' THEN length(typed[2])
            WHEN 'products' THEN typed[3]::DECIMAL(12, 2)
            WHEN 'order_items' THEN typed[4]::DECIMAL(20, 0) * typed[5]::DECIMAL(12, 2)
            ELSE typed[4]::DECIMAL(12, 2)
        END AS control
    FROM loaded_records
    UNION ALL
    SELECT 'product_details', stock FROM loaded_details
)
SELECT
    table_name,
    count(control) AS row_count,
    if(count(control) > 0, 'OK', 'EMPTY') AS status,
    coalesce(sum(control), 0) AS control_total
FROM (SELECT table_name FROM export_columns UNION SELECT 'product_details')
LEFT JOIN contributions USING (table_name)
GROUP BY table_name
