-- What the lines of every order id add up to.
SELECT
    order_id,
    count(*) AS line_count,
    count(DISTINCT product_id) AS products,
    sum(quantity::DECIMAL(20, 0) * unit_price) AS line_total
FROM shop_order_items
GROUP BY order_id
