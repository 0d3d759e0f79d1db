SELECT id, name, price
FROM shop_products
QUALIFY row_number() OVER (ORDER BY price DESC, id) <= 15
ORDER BY price DESC, id
