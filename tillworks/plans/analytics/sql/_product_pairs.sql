-- with: basket_members
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b
FROM basket_members AS a
JOIN basket_members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 3
