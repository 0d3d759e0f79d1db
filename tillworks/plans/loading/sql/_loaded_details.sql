-- with: loaded_records, walked_pages, feed_records
-- The details that the feed gives the products of the newest export.
WITH walked AS (
    SELECT
        *,
        product_id IN (SELECT typed[1]::BIGINT FROM loaded_records WHERE table_name = 'products')
            AS known
    FROM feed_records
    WHERE page_id IN (SELECT page_id FROM walked_pages)
)
SELECT product_id, stock, rating, weight
FROM walked
WHERE known
    AND fetch_id IN (SELECT fetch_id FROM walked_pages WHERE completes)
    AND fetch_id NOT IN (
        SELECT fetch_id FROM walked WHERE product_id IS NULL OR known AND NOT valid
    )
WINDOW newest AS (PARTITION BY product_id ORDER BY fetched_at DESC, page_id DESC, pos DESC)
QUALIFY row_number() OVER newest = 1
