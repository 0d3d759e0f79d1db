WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders
    WHERE user_id IN (SELECT id FROM shop_users)
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    sum(total_amount) AS revenue,
    active_users / cohort_size AS retention
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
