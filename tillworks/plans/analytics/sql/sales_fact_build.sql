SELECT
    line.id AS line_id,
    order_id,
    line.product_id,
    quantity,
    (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS revenue,
    order_date,
    user_id,
    country.name AS country_name,
    country.region AS country_region,
    shipping_zone,
    product.name AS product_name,
    price AS list_price,
    slug AS category_slug,
    rating
FROM shop_order_items AS line
LEFT JOIN shop_orders AS placed ON placed.id = order_id
LEFT JOIN shop_users AS buyer ON buyer.id = user_id
LEFT JOIN shop_countries AS country
    ON strip_accents(lower(code)) = strip_accents(lower(buyer.country_code))
LEFT JOIN shop_shipping_regions AS terms
    ON strip_accents(lower(terms.country_code)) = strip_accents(lower(buyer.country_code))
LEFT JOIN shop_products AS product ON product.id = line.product_id
LEFT JOIN shop_categories AS category ON category.id = category_id
LEFT JOIN shop_product_details AS details ON details.product_id = line.product_id
