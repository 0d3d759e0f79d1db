-- with: complete_orders
SELECT id, user_id, order_date, total_amount
FROM complete_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1
