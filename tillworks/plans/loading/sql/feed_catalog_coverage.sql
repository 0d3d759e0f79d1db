-- with: feed_records
SELECT
    coalesce(mention.product_id, id) AS product_id,
    CASE WHEN id IS NULL THEN 'UNKNOWN' WHEN count(pos) = 0 THEN 'NOT_IN_FEED' ELSE 'KNOWN' END
        AS coverage,
    count(pos) AS record_count,
    max(fetched_at)::DATE AS last_seen
FROM (SELECT * FROM feed_records WHERE product_id IS NOT NULL) AS mention
FULL JOIN shop_products ON id = mention.product_id
GROUP BY mention.product_id, id
