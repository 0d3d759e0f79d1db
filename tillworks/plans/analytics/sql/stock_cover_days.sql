WITH sales AS (
    SELECT *, order_date > (SELECT max(order_date) FROM shop_orders) - 90 AS recent
    FROM shop_order_items
    JOIN shop_orders ON shop_orders.id = order_id
)
SELECT
    product_id,
    stock,
    coalesce(sum(quantity) FILTER (recent), 0)::BIGINT AS units_90d,
    CASE WHEN units_90d > 0 THEN 90 * greatest(stock, 0)::DOUBLE / units_90d END AS cover_days,
    max(order_date) FILTER (quantity > 0) AS last_sold
FROM shop_product_details
LEFT JOIN sales USING (product_id)
WHERE product_id IN (SELECT id FROM shop_products)
GROUP BY product_id, stock
