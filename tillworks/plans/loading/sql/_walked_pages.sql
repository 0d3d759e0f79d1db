-- with: readable_pages
-- The pages that each fetch takes, found by really stepping from one offset to the next.
WITH RECURSIVE answers AS (
    SELECT page_id, fetch_id, page_skip, total, len(records) AS record_count
    FROM readable_pages
    WINDOW newest AS (PARTITION BY fetch_id, page_skip ORDER BY fetched_at DESC, page_id DESC)
    QUALIFY row_number() OVER newest = 1
),
steps AS (
    SELECT * FROM answers WHERE page_skip = 0
    UNION ALL
    SELECT answers.*
    FROM steps
    JOIN answers ON answers.fetch_id = steps.fetch_id AND answers.page_skip = steps.page_skip + 30
    WHERE steps.page_skip + 30 < steps.total
)
SELECT *, page_skip + 30 >= total AS completes FROM steps
