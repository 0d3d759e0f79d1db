WITH daily AS (
    SELECT product_id, sum(quantity) AS units
    FROM shop_order_items
    JOIN shop_orders ON shop_orders.id = order_id
    WHERE quantity > 0 AND order_date > (SELECT max(order_date) FROM shop_orders) - 90
    GROUP BY product_id, order_date
),
demand AS (
    -- The margin is the root of "square", divided by 9000.
    SELECT
        id AS product_id,
        coalesce(sum(units), 0) AS total,
        165 * 165 * 14 * coalesce(90 * sum(units * units) - sum(units) * sum(units), 0) AS square,
        floor(sqrt(square) / 9000)::HUGEINT AS rough
    FROM shop_products
    LEFT JOIN daily ON product_id = id
    GROUP BY id
)
SELECT
    product_id,
    total::BIGINT AS demand_units,
    ((14 * total + 89) // 90)::BIGINT AS delivery_units,
    (rough + (9000 * 9000 * rough * rough < square)::INT)::BIGINT AS safety_units,
    stock,
    CASE WHEN stock IS NOT NULL
        THEN greatest(delivery_units + safety_units - greatest(stock, 0), 0)
    END AS order_units
FROM demand
LEFT JOIN shop_product_details USING (product_id)
