-- with: walked_pages, feed_records
WITH faults (fetch_id, page_skip, pos, cause) AS (
    SELECT
        walked_pages.fetch_id,
        page_skip,
        pos,
        coalesce(
            'invalid '
            || concat_ws(
                ',',
                if(stock IS NULL, 'stock', NULL),
                if(rating IS NULL, 'rating', NULL),
                if(weight IS NULL, 'weight', NULL)
            )
            || ' for product ' || product_id,
            'record without an id'
        )
    FROM feed_records
    JOIN walked_pages USING (page_id)
    WHERE product_id IS NULL OR NOT valid AND product_id IN (SELECT id FROM shop_products)
    UNION ALL
    SELECT fetch_id, 30 * count(page_id), NULL, 'no readable page'
    FROM (SELECT DISTINCT fetch_id FROM feed_pages)
    LEFT JOIN walked_pages USING (fetch_id)
    GROUP BY fetch_id
    HAVING bool_or(completes) IS NOT TRUE
)
SELECT * FROM faults QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page_skip, pos) = 1
