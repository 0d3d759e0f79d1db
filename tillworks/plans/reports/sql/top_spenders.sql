WITH spenders AS (
    SELECT
        user_id,
        sum(total_amount) AS spent,
        (sum(rating) * 100)::HUGEINT AS points,
        count(*) AS n
    FROM shop_order_items
    JOIN shop_product_details USING (product_id)
    JOIN shop_orders ON shop_orders.id = order_id
    GROUP BY user_id
)
SELECT
    name,
    spent AS total_gastado,
    (sign(points) * ((2 * abs(points) + n) // (2 * n)) * 0.01)::DECIMAL(3, 2)
        AS rating_promedio_productos
FROM spenders
JOIN shop_users ON id = user_id
ORDER BY spent DESC, id
LIMIT 3
