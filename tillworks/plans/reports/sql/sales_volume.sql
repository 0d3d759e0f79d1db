SELECT count(*) AS total_pedidos, sum(total_amount) AS monto_total_recaudado
FROM shop_orders
