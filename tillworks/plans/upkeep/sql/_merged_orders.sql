-- with: latest_orders
SELECT * FROM latest_orders
UNION ALL BY NAME
SELECT * FROM shop_orders WHERE id NOT IN (SELECT id FROM latest_orders)
