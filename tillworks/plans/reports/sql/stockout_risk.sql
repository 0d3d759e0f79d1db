-- with: product_sales
SELECT
    product.id,
    product.name AS producto,
    category.name AS categoria,
    rating,
    stock AS stock_actual,
    units AS unidades_vendidas,
    if(stock < 10, 'CRITICO', 'BAJO') AS alerta_stock
FROM product_sales
JOIN shop_product_details USING (product_id)
JOIN shop_products AS product ON product.id = product_id
JOIN shop_categories AS category ON category.id = category_id
WHERE rating >= 4 AND stock < 30
ORDER BY stock, units DESC, product.id
