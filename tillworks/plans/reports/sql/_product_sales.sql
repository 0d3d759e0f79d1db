-- Units and revenue of every product id that is on an order line.
SELECT
    product_id,
    sum(quantity)::BIGINT AS units,
    sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue
FROM shop_order_items
GROUP BY product_id
