SELECT
    region,
    category_id,
    count(DISTINCT user_id) AS buyers,
    sum(quantity)::BIGINT AS units,
    sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue
FROM shop_order_items
JOIN shop_orders ON shop_orders.id = order_id
JOIN shop_users ON shop_users.id = user_id
JOIN shop_countries ON strip_accents(lower(code)) = strip_accents(lower(country_code))
JOIN shop_products ON shop_products.id = product_id
JOIN shop_categories ON shop_categories.id = category_id
GROUP BY ALL
