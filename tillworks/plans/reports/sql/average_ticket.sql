WITH totals AS (
    SELECT (sum(total_amount) * 100)::HUGEINT AS cents, nullif(count(*), 0) AS n
    FROM shop_orders
    WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
)
SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2)
    AS ticket_promedio_2024
FROM totals
