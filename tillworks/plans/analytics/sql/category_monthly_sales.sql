WITH months AS (
    SELECT
        category_id,
        date_trunc('month', order_date)::DATE AS order_month,
        category.name AS category_name,
        sum(quantity)::BIGINT AS units,
        sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue,
        sum(quantity::DECIMAL(20, 0) * (price - unit_price)) AS discount
    FROM shop_order_items
    JOIN shop_orders AS placed ON placed.id = order_id
    JOIN shop_products AS product ON product.id = product_id
    JOIN shop_categories AS category ON category.id = category_id
    GROUP BY ALL
)
SELECT months.*, earlier.revenue AS revenue_year_before
FROM months
LEFT JOIN months AS earlier
    ON earlier.category_id = months.category_id
    AND earlier.order_month + INTERVAL 12 MONTHS = months.order_month
