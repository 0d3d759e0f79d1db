WITH sold AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        product_id,
        name AS product_name,
        sum(quantity)::BIGINT AS units
    FROM shop_order_items
    JOIN shop_orders ON shop_orders.id = order_id
    JOIN shop_products ON shop_products.id = product_id
    GROUP BY ALL
)
SELECT
    order_month,
    row_number() OVER (PARTITION BY order_month ORDER BY units DESC, product_id)::INTEGER AS place,
    product_id,
    product_name,
    units
FROM sold
QUALIFY place <= 5
