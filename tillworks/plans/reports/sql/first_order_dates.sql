SELECT buyer.name, placed.order_date AS primer_pedido
FROM shop_orders AS placed
JOIN shop_users AS buyer ON buyer.id = placed.user_id
QUALIFY row_number() OVER (PARTITION BY buyer.id ORDER BY placed.order_date) = 1
ORDER BY primer_pedido, buyer.id
