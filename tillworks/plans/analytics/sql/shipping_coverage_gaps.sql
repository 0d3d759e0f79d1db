SELECT
    min(country_code) AS country_code,
    count(DISTINCT shop_users.id) AS users,
    count(DISTINCT user_id) AS buyers,
    count(user_id) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM shop_users
LEFT JOIN shop_orders ON user_id = shop_users.id
WHERE strip_accents(lower(country_code))
    NOT IN (SELECT strip_accents(lower(country_code)) FROM shop_shipping_regions)
GROUP BY strip_accents(lower(country_code))
