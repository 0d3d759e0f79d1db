-- with: order_sums
SELECT
    order_id,
    total_amount AS old_total,
    try_cast(line_total AS DECIMAL(12, 2)) AS new_total,
    new_total - old_total AS difference
FROM shop_orders
JOIN order_sums ON order_id = id
WHERE difference <> 0
