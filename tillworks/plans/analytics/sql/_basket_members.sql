SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
