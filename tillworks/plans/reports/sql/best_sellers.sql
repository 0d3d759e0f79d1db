-- with: product_sales
SELECT id, name, units AS unidades_vendidas
FROM product_sales
JOIN shop_products ON id = product_id
ORDER BY units DESC, id
LIMIT 5
