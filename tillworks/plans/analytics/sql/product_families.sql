-- with: product_pairs
WITH RECURSIVE ties AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM product_pairs
    WHERE 10 * shared_baskets >= greatest(baskets_a, baskets_b)
),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM basket_members
    UNION
    SELECT other, origin FROM reached JOIN ties USING (product_id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)
