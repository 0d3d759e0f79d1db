SELECT
    user_id,
    ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INTEGER AS recency_days,
    count(*) AS order_count,
    sum(total_amount) AS spend
FROM shop_orders
WHERE user_id IN (SELECT id FROM shop_users)
GROUP BY user_id
