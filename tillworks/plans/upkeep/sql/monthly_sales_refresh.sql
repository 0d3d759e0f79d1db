-- with: merged_orders
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) FILTER (NOT merged) AS orders_before,
        coalesce(sum(total_amount) FILTER (NOT merged), 0) AS revenue_before,
        count(*) FILTER (merged) AS order_count,
        coalesce(sum(total_amount) FILTER (merged), 0) AS revenue
    FROM (
        SELECT *, false AS merged FROM shop_orders
        UNION ALL BY NAME
        SELECT *, true AS merged FROM merged_orders
    )
    GROUP BY ALL
)
SELECT
    *,
    (
        sign(revenue) * 0.01
        * (((200 * abs(revenue))::HUGEINT + order_count) // nullif(2 * order_count, 0))
    )::DECIMAL(12, 2) AS mean_ticket
FROM months
