-- with: export_outcomes
WITH steps AS (
    SELECT export_no AS newer, lag(export_no) OVER (ORDER BY export_no) AS older
    FROM (SELECT DISTINCT export_no FROM export_lines)
    QUALIFY older IS NOT NULL
),
counted AS (
    SELECT export_no, table_name, typed[1] AS id, typed
    FROM export_outcomes
    WHERE outcome IN ('loaded', 'repeated_unique')
        AND table_name NOT IN ('countries', 'shipping_regions')
),
compared AS (
    SELECT newer, table_name, id, earlier.typed AS was, later.typed AS becomes
    FROM (SELECT * FROM counted JOIN steps ON export_no = older) AS earlier
    FULL JOIN (SELECT * FROM counted JOIN steps ON export_no = newer) AS later
        USING (newer, table_name, id)
)
SELECT
    newer AS export_no,
    table_name,
    id::BIGINT AS id,
    CASE WHEN was IS NULL THEN 'INSERT' WHEN becomes IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type,
    string_agg(column_name, ',' ORDER BY place) FILTER (was[place] <> becomes[place])
        AS changed_columns
FROM compared
JOIN export_columns USING (table_name)
WHERE was IS DISTINCT FROM becomes
GROUP BY ALL
