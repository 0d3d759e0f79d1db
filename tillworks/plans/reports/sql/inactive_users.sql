SELECT name, email
FROM shop_users
WHERE id NOT IN (SELECT user_id FROM shop_orders)
