-- with: loaded_details
SELECT
    product_id AS id,
    product.typed[2] AS producto,
    category.typed[3] AS categoria,
    rating,
    stock AS stock_actual,
    sum(line.typed[4]::INTEGER)::BIGINT AS unidades_vendidas,
    if(stock < 10, 'CRITICO', 'BAJO') AS alerta_stock
FROM loaded_details
JOIN loaded_records AS product
    ON product.table_name = 'products' AND product.typed[1] = product_id::VARCHAR
JOIN loaded_records AS category
    ON category.table_name = 'categories' AND category.typed[1] = product.typed[4]
JOIN loaded_records AS line
    ON line.table_name = 'order_items' AND line.typed[3] = product.typed[1]
WHERE rating >= 4 AND stock < 30
GROUP BY ALL
ORDER BY stock_actual, unidades_vendidas DESC, id
