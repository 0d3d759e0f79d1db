WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM shop_orders
),
days AS (
    SELECT
        today AS order_date,
        count(*) FILTER (placed.order_date = today) AS order_count,
        coalesce(sum(total_amount) FILTER (placed.order_date = today), 0) AS revenue,
        coalesce(sum(total_amount), 0) AS revenue_28d,
        count(DISTINCT user_id) AS buyers_28d
    FROM calendar
    LEFT JOIN shop_orders AS placed ON placed.order_date BETWEEN today - 27 AND today
    GROUP BY today
)
SELECT *, sum(revenue) OVER (ORDER BY order_date) AS revenue_to_date FROM days
