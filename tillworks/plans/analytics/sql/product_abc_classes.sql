-- with: product_sales
SELECT
    product_id,
    revenue,
    row_number() OVER ranking AS place,
    sum(revenue) OVER ranking - revenue AS revenue_before,
    CASE
        WHEN revenue_before * 100 < 80 * sum(revenue) OVER () THEN 'A'
        WHEN revenue_before * 100 < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM product_sales
WHERE revenue > 0 AND product_id IN (SELECT id FROM shop_products)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
