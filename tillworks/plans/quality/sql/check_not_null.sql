WITH cells AS (
    SELECT DISTINCT
        'incoming_orders' AS table_name,
        message_id,
        unnest(['id', 'user_id', 'order_date', 'total_amount']) AS column_name,
        unnest([id IS NULL, user_id IS NULL, order_date IS NULL, total_amount IS NULL]) AS missing
    FROM incoming_orders
    UNION ALL
    SELECT DISTINCT
        'incoming_users',
        message_id,
        unnest(['name', 'email', 'country_code', 'created_at']),
        unnest([name IS NULL, email IS NULL, country_code IS NULL, created_at IS NULL])
    FROM incoming_users
),
required (table_name, column_name) AS (
    SELECT 'incoming_orders', unnest(['id', 'user_id', 'order_date', 'total_amount'])
    UNION ALL
    SELECT 'incoming_users', unnest(['name', 'email', 'country_code', 'created_at'])
)
SELECT
    table_name,
    column_name,
    count(message_id) AS checked,
    count(*) FILTER (missing) AS null_count,
    min(message_id) FILTER (missing) AS first_message_id
FROM required
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
