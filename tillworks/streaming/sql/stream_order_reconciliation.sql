-- with: order_sums
SELECT
    coalesce(id, order_id) AS order_id,
    coalesce(line_count, 0) AS line_count,
    total_amount AS total_cabecera,
    line_total AS total_calculado,
    CASE
        WHEN id IS NULL THEN 'SIN CABECERA'
        WHEN line_total IS NULL THEN 'SIN LINEAS'
        ELSE if(total_amount = line_total, 'COINCIDE', 'NO COINCIDE')
    END AS validacion
FROM shop_orders
FULL JOIN order_sums ON order_sums.order_id = id
