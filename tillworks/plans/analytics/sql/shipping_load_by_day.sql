SELECT
    shipping_zone,
    order_date + estimated_days AS due_date,
    count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(quantity::DECIMAL(20, 0) * weight), 0) AS total_weight,
    count(*) - count(weight) AS unweighed_lines
FROM shop_order_items
LEFT JOIN shop_product_details USING (product_id)
JOIN shop_orders AS placed ON placed.id = order_id
JOIN shop_users AS buyer ON buyer.id = user_id
JOIN shop_shipping_regions AS terms
    ON strip_accents(lower(terms.country_code)) = strip_accents(lower(buyer.country_code))
WHERE quantity > 0
GROUP BY ALL
