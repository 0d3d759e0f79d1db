-- with: product_pairs
SELECT
    *,
    shared_baskets * (SELECT count(DISTINCT order_id) FROM basket_members) / (baskets_a * baskets_b)
        AS lift
FROM product_pairs
