SELECT
    product_id,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS units_sold,
    -sum(if(quantity < 0, quantity, 0))::BIGINT AS units_returned,
    -sum(quantity::DECIMAL(20, 0) * unit_price) FILTER (quantity < 0) AS refunded,
    category_id,
    units_returned / nullif(units_sold, 0) AS return_rate,
    sum(units_returned) OVER category / nullif(sum(units_sold) OVER category, 0)
        AS category_return_rate
FROM shop_order_items
JOIN shop_products ON shop_products.id = product_id
GROUP BY product_id, category_id
WINDOW category AS (PARTITION BY category_id)
QUALIFY units_returned > 0
