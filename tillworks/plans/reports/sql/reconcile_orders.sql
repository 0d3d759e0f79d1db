-- with: order_sums
SELECT
    order_id,
    products AS items_distintos,
    total_amount AS total_cabecera,
    line_total AS total_calculado,
    if(total_amount = line_total, 'COINCIDE', 'NO COINCIDE') AS validacion
FROM order_sums
JOIN shop_orders ON id = order_id
