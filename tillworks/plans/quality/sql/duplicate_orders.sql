WITH contents AS (
    SELECT order_id, list_sort(list((product_id, quantity, unit_price))) AS lines
    FROM shop_order_items
    GROUP BY order_id
)
SELECT
    order_id,
    min(id) OVER (PARTITION BY user_id, order_date, total_amount, lines) AS original_id,
    len(lines) AS line_count,
    total_amount
FROM shop_orders
JOIN contents ON order_id = id
QUALIFY order_id <> original_id
