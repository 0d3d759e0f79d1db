-- with: product_sales
WITH bands (lowest, label) AS (
    VALUES
        (4.5, '4.5 - 5.0 (Excelente)'),
        (4.0, '4.0 - 4.4 (Muy Bueno)'),
        (3.0, '3.0 - 3.9 (Bueno)'),
        (-10.0, '< 3.0 (Regular)')
)
SELECT
    (SELECT arg_max(label, lowest) FROM bands WHERE lowest <= rating) AS rango_rating,
    count(*) AS cantidad_productos,
    sum(units)::BIGINT AS unidades_vendidas,
    sum(revenue) AS revenue_total
FROM product_sales
JOIN shop_product_details USING (product_id)
WHERE product_id IN (SELECT id FROM shop_products)
GROUP BY 1
ORDER BY 4 DESC, 1
