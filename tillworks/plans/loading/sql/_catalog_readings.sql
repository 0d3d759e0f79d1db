-- with: feed_records
-- The valid records of catalog products; recency is 1 for a product's last one.
SELECT
    *,
    row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, page_id DESC, pos DESC)
        AS recency
FROM feed_records
WHERE valid AND product_id IN (SELECT id FROM shop_products)
