-- with: complete_orders
SELECT user_id, name, offered.id AS order_id, order_date AS first_order_date
FROM complete_orders AS offered
JOIN shop_users ON shop_users.id = user_id
WHERE user_id NOT IN (SELECT user_id FROM shop_orders)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date, offered.id) = 1
