-- with: latest_orders
SELECT
    order_date,
    count(*) AS order_count,
    sum(total_amount) AS revenue,
    (
        sign(revenue) * 0.01 * (((200 * abs(revenue))::HUGEINT + order_count) // (2 * order_count))
    )::DECIMAL(12, 2) AS mean_ticket
FROM latest_orders
GROUP BY order_date
