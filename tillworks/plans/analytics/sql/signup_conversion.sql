WITH delays AS (
    SELECT
        created_at,
        (SELECT min(order_date) FROM shop_orders WHERE user_id = account.id) - created_at AS days
    FROM shop_users AS account
)
SELECT
    date_trunc('month', created_at)::DATE AS signup_month,
    count(*) AS signups,
    count(days) AS buyers,
    count(*) - count(days) AS inactive,
    count(*) FILTER (days <= 30) AS buyers_within_30d,
    median(if(days < 0, 0, days)) AS median_delay
FROM delays
GROUP BY ALL
