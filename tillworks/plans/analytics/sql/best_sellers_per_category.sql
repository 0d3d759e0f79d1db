-- with: product_sales
SELECT
    category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY units DESC, id)::INTEGER AS place,
    product_id,
    name AS product_name,
    units
FROM product_sales
JOIN shop_products ON id = product_id
WHERE category_id IN (SELECT id FROM shop_categories)
QUALIFY place <= 5
